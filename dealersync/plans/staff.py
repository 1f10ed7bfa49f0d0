"""Staff and payroll reports: headcount, attrition, payroll cost and the
reporting structure of dealer employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_text, month_start
from ..operators.hierarchy import manager_edges, reporting_chains, span_of_control
from ..operators.ranking import overall_rank
from .facts import sales
from .views import tehsil_executives, village_coverage


def headcount_by_designation(tables) -> DataFrame:
    """Current employees per designation code with the code's designation groups."""
    current = (tables.table("dealer_staff")
               .where(F.col("leaving_date").isNull() & F.col("emp_cd").isNotNull())
               .groupBy("desg_cd").agg(F.countDistinct("emp_cd").alias("headcount")))
    groups = (tables.table("designations").where(F.col("desg_cd").isNotNull())
              .groupBy("desg_cd").agg(F.array_sort(F.collect_set("desig_group")).alias("groups")))
    out = current.join(groups, ["desg_cd"], "left")
    return out.select("desg_cd", "headcount",
                      F.coalesce(F.col("groups"), F.array().cast("array<string>")).alias("groups"))


def payroll_cost_by_state(tables) -> DataFrame:
    """Paid payroll lines, employees and gross pay per state and pay month."""
    lines = tables.table("payroll_staff").where(F.col("pay_status") == F.lit("PAID")).dropDuplicates()
    states = (tables.table("payroll_locations").where(F.col("locn_cd").isNotNull())
              .select("locn_cd", "state_cd").distinct())
    placed = lines.join(states, ["locn_cd"], "left")
    return (placed.groupBy("state_cd", "pay_month")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("empl_no").alias("employees"),
                 F.sum("gross_pay").cast("decimal(22,2)").alias("gross")))


def staff_attrition_by_month(spark: SparkSession, tables, year: int = 2024) -> DataFrame:
    """Opening headcount, joiners and leavers per month of ``year``.

    An employee with several rows uses the earliest join date and, unless
    some row is still open (no leaving date), the latest leaving date.
    The twelve months are columns of one distributed aggregate (partial sums
    per task), then turned into rows; employees are never paired with months.
    """
    staff = tables.table("dealer_staff").where(F.col("emp_cd").isNotNull())
    people = staff.groupBy("emp_cd").agg(
        F.min("join_date").alias("joined"),
        F.when(F.count(F.when(F.col("leaving_date").isNull(), F.lit(1))) > 0, F.lit(None))
        .otherwise(F.max("leaving_date")).alias("left_on"))
    joined_m = month_start("joined")
    left_m = month_start("left_on")
    # Month by whose start both dates have passed (the employee has come and gone).
    gone_m = F.when(F.col("joined").isNotNull() & F.col("left_on").isNotNull(),
                    month_start(F.greatest("joined", "left_on")))
    sums = []
    for m in range(1, 13):
        first = F.make_date(F.lit(year), F.lit(m), F.lit(1))
        sums += [
            F.count(F.when(joined_m < first, F.lit(1))).alias(f"a{m}"),
            F.count(F.when(gone_m < first, F.lit(1))).alias(f"b{m}"),
            F.count(F.when(joined_m == first, F.lit(1))).alias(f"j{m}"),
            F.count(F.when(left_m == first, F.lit(1))).alias(f"l{m}"),
        ]
    totals = people.agg(*sums)
    rows = ", ".join(f"make_date({year}, {m}, 1), a{m} - b{m}, j{m}, l{m}" for m in range(1, 13))
    return totals.selectExpr(f"stack(12, {rows}) as (month, opening, joiners, leavers)") \
        .select("month", *[F.col(c).cast("bigint").alias(c) for c in ("opening", "joiners", "leavers")])


def staff_reporting_chains(tables) -> DataFrame:
    """Each employee's chain of managers to the top, tolerating self-references,
    unknown managers and loops."""
    edges = manager_edges(tables.table("dealer_staff"), "emp_cd", "reports_to")
    chains = reporting_chains(edges)
    return chains.select(F.col("node").alias("emp_cd"), F.col("top").alias("top_emp_cd"),
                         "depth", "stop_reason")


def manager_span_rollup(tables) -> DataFrame:
    """Direct reports and everyone below each employee in the reporting structure."""
    edges = manager_edges(tables.table("dealer_staff"), "emp_cd", "reports_to")
    return span_of_control(edges).withColumnRenamed("node", "emp_cd")


def outlet_staff_coverage(tables) -> DataFrame:
    """Per distinct outlet of the master: current staff, rural executives and sales."""
    rural = (tables.table("designations").where(F.col("desig_group") == F.lit("RURAL"))
             .where(F.col("desg_cd").isNotNull()).select("desg_cd").distinct()
             .withColumn("_rural", F.lit(True)))
    current = (tables.table("dealer_staff")
               .where(F.col("leaving_date").isNull() & F.col("emp_cd").isNotNull())
               .join(rural, ["desg_cd"], "left"))
    people = (current.groupBy("dealer_map_cd", "loc_cd")
              .agg(F.countDistinct("emp_cd").alias("staff"),
                   F.countDistinct(F.when(F.col("_rural"), F.col("emp_cd"))).alias("rural_execs")))
    sold = (sales(tables).groupBy("dealer_map_cd", "loc_cd").agg(F.count(F.lit(1)).alias("sales")))
    outlets = tables.table("dealer_outlets").select("dealer_map_cd", "loc_cd").distinct()
    out = outlets.join(people, ["dealer_map_cd", "loc_cd"], "left").join(
        sold, ["dealer_map_cd", "loc_cd"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("dealer_map_cd", "loc_cd",
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                        for c in ("staff", "rural_execs", "sales")])


def staff_productivity_by_outlet(tables) -> DataFrame:
    """Per outlet and invoice month: sales, sales executives employed there that
    month, and sales per executive (null without executives).

    An executive is a distinct employee code on a staff row of the outlet
    whose designation some principal files under SALES, employed for part of
    the month (joined by its last day, not left before its first).
    """
    sold = (sales(tables).where(F.col("dealer_map_cd").isNotNull() & F.col("loc_cd").isNotNull()
                                & F.col("inv_date").isNotNull())
            .groupBy("dealer_map_cd", "loc_cd", month_start("inv_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales")))
    sales_codes = (tables.table("designations").where(F.col("desig_group") == F.lit("SALES"))
                   .where(F.col("desg_cd").isNotNull()).select("desg_cd").distinct())
    staff_rows = (tables.table("dealer_staff")
                  .where(F.col("emp_cd").isNotNull() & F.col("join_date").isNotNull())
                  .join(sales_codes, ["desg_cd"], "left_semi"))
    employed = (sold.select("dealer_map_cd", "loc_cd", "month")
                .join(staff_rows.select("dealer_map_cd", "loc_cd", "emp_cd", "join_date", "leaving_date"),
                      ["dealer_map_cd", "loc_cd"])
                .where((month_start("join_date") <= F.col("month"))
                       & (F.col("leaving_date").isNull() | (month_start("leaving_date") >= F.col("month"))))
                .groupBy("dealer_map_cd", "loc_cd", "month")
                .agg(F.countDistinct("emp_cd").alias("executives")))
    out = sold.join(employed, ["dealer_map_cd", "loc_cd", "month"], "left")
    execs = F.coalesce(F.col("executives"), F.lit(0)).cast("bigint")
    return out.select("dealer_map_cd", "loc_cd", "month", "sales", execs.alias("executives"),
                      F.when(execs > 0, F.col("sales") / execs).alias("sales_per_executive"))


def payroll_cost_per_sale(tables) -> DataFrame:
    """Sales, paid gross and gross per sale for each dealer and month.

    A paid line counts for every dealer of its cost centre. Lines are added up
    per cost centre before they are spread over dealers.
    """
    sold = (sales(tables).groupBy("dealer_map_cd", month_start("inv_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales")))
    paid = (tables.table("payroll_staff").where(F.col("pay_status") == "PAID").dropDuplicates()
            .groupBy("locn_cd", month_start("pay_month").alias("month")).agg(F.sum("gross_pay").alias("gross")))
    dealers = tables.table("payroll_locations").select("locn_cd", "dealer_map_cd").distinct()
    gross = paid.join(dealers, "locn_cd").groupBy("dealer_map_cd", "month").agg(F.sum("gross").alias("gross"))
    whole = F.col("dealer_map_cd").isNotNull() & F.col("month").isNotNull()
    return sold.where(whole).join(gross.where(whole), ["dealer_map_cd", "month"], "full").select(
        "dealer_map_cd", "month", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.col("gross").cast("decimal(22,2)").alias("gross"),
        (F.col("gross").cast("double") / F.nullif("sales", F.lit(0))).alias("cost_per_sale"))


def payroll_employee_links(tables) -> DataFrame:
    """The dealer employee behind each payroll number, with the way it was found.

    A payroll line's own link counts if the names agree. Numbers without such a
    link are matched by name within the dealers of their cost centres. Several
    employees for one number leave it ``ambiguous``. Names compare without case
    and extra spaces.
    """
    def named(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("name", F.lower(clean_text(name)))

    employees = named(tables.table("dealer_staff"), "emp_name").select("emp_cd", "name", "dealer_map_cd").distinct()
    lines = (named(tables.table("payroll_staff"), "empl_name").where(F.col("empl_no").isNotNull())
             .select("empl_no", "dms_emp_cd", "name", "locn_cd").distinct())

    def candidates(found: DataFrame, method: str) -> DataFrame:
        codes = found.where(F.col("emp_cd").isNotNull()).select("empl_no", "emp_cd").distinct()
        return codes.groupBy("empl_no").agg(F.count(F.lit(1)).alias("candidates"), F.min("emp_cd").alias("emp_cd"),
                                            F.lit(method).alias("method"))

    linked = candidates(lines.withColumnRenamed("dms_emp_cd", "emp_cd")
                        .join(employees.select("emp_cd", "name").distinct(), ["emp_cd", "name"]), "link")
    places = tables.table("payroll_locations").select("locn_cd", "dealer_map_cd").distinct()
    open_lines = lines.join(linked, "empl_no", "left_anti").select("empl_no", "name", "locn_cd").distinct()
    by_name = candidates(open_lines.join(places, "locn_cd").select("empl_no", "name", "dealer_map_cd").distinct()
                         .join(employees, ["name", "dealer_map_cd"]), "name")
    numbers = lines.select("empl_no").distinct().join(linked.unionByName(by_name), "empl_no", "left")
    several = F.col("candidates") > 1
    return numbers.select(
        "empl_no", F.when(~several, F.col("emp_cd")).alias("emp_cd"),
        F.when(several, "ambiguous").otherwise(F.coalesce("method", F.lit("none"))).alias("method"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def rural_executive_gaps(tables) -> DataFrame:
    """Sub-districts ranked by the unreached rural households per executive, were one more posted."""
    unreached = village_coverage(tables).where(~F.col("covered")).select("village_cd")
    villages = (tables.table("geo_villages").where((F.col("village_type") == "R") & F.col("tehsil_cd").isNotNull())
                .groupBy("tehsil_cd", "village_cd").agg(F.max("households").alias("households"))
                .join(unreached, "village_cd", "left_semi")
                .groupBy("tehsil_cd").agg(F.count(F.lit(1)).alias("uncovered"), F.sum("households").alias("households")))
    gaps = tehsil_executives(tables).join(villages, "tehsil_cd", "left").select(
        "tehsil_cd", "executives", F.coalesce("uncovered", F.lit(0)).cast("bigint").alias("uncovered"),
        F.coalesce("households", F.lit(0)).cast("bigint").alias("households"))
    need = gaps.withColumn("need", F.col("households") / (F.col("executives") + 1))
    return overall_rank(need, [F.desc("need"), F.asc("tehsil_cd")], "priority")
