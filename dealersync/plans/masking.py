"""Copies of staff, payroll and invoice tables without personal identifiers.

Each identifier is replaced by its HMAC-SHA256 under a secret. Equal values get
equal tokens in every table, so the copies join as the originals do, and nobody
without the secret can tell which value a token stands for.

The secret only enters query plans as two derived constants. Still, whoever has
these can make tokens, so keep plans and event logs of a masking run as safe as
the secret, for example by ``spark.redaction.string.regex``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Warehouse
from .feeds import apply_invoice_changes
from .status import FAILED, OK, Status

#: The columns of each masked table that identify a person or a vehicle.
IDENTIFIERS = {
    "dealer_staff": ("emp_cd", "reports_to", "emp_name"),
    "payroll_staff": ("empl_no", "dms_emp_cd", "empl_name"),
    "invoice_feed": ("order_party_cd", "inv_party_cd", "vin", "engine_num", "chassis_num"),
}
TOKEN_CHARS = 32

_BLOCK_BYTES = 64


def keyed_token(value: Column, secret: bytes, chars: int = TOKEN_CHARS) -> Column:
    """The first hex digits of the HMAC-SHA256 of a text; null stays null."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, chars)


def mask(rows: DataFrame, columns: Sequence[str], secret: bytes) -> DataFrame:
    """``rows`` with the named columns replaced by tokens, all else unchanged."""
    return rows.withColumns({c: keyed_token(F.col(c), secret) for c in columns})


def write_masked_copies(tables, target: Warehouse, secret: bytes) -> list[Status]:
    """Write the masked tables to ``target``; one status per table.

    Messages of failures can quote a query plan, so a status only names the
    kind of error.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone make the tokens")
    statuses = []
    for name, columns in IDENTIFIERS.items():
        try:
            rows = apply_invoice_changes(tables) if name == "invoice_feed" else tables.table(name)
            statuses.append(Status(name, OK, target.replace(name, mask(rows, columns, secret))))
        except Exception as error:  # one table's failure must not stop the others
            statuses.append(Status(name, FAILED, None, type(error).__name__))
    return statuses
