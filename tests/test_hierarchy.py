"""Manager chains and spans on small made-up org charts, against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dealersync.operators.hierarchy import manager_edges, reporting_chains, span_of_control


def brute(staff):
    managers = {}
    for emp, boss in staff:
        if emp is None:
            continue
        managers.setdefault(emp, None)
        if boss is not None and (managers[emp] is None or boss < managers[emp]):
            managers[emp] = boss
    chains, paths = {}, {}
    for e in managers:
        path = [e]
        while True:
            m = managers[path[-1]]
            if m is None:
                reason = "top"; break
            if m not in managers:
                reason = "missing"; break
            if m in path:
                reason = "loop"; break
            path.append(m)
        chains[e] = (path[-1], len(path) - 1, reason)
        paths[e] = path
    span = {}
    for m in managers:
        direct = sum(1 for e, b in managers.items() if e != m and b == m)
        total = sum(1 for e, p in paths.items() if e != m and m in p[1:])
        span[m] = (direct, total)
    return chains, span


def run(spark, staff):
    df = spark.createDataFrame(staff, "emp_cd string, reports_to string")
    edges = manager_edges(df, "emp_cd", "reports_to")
    chains = {r["node"]: (r["top"], r["depth"], r["stop_reason"])
              for r in reporting_chains(edges).collect()}
    span = {r["node"]: (r["direct_reports"], r["total_reports"])
            for r in span_of_control(edges).collect()}
    return chains, span


# Made-up employees: a tree, a self-reference, a two-person loop with a tail,
# an unknown manager, a repeated row and a row without an employee code.
STAFF = [("a", None), ("b", "a"), ("c", "b"), ("d", "b"), ("e", "e"), ("f", "g"), ("g", "f"),
         ("h", "f"), ("i", "h"), ("j", "zz"), ("k", "j"), ("c", "b"), (None, "a"), ("l", "m"),
         ("l", "a"), ("m", "l")]


def test_chains_and_spans_on_fixed_chart(spark):
    assert run(spark, STAFF) == brute(STAFF)


names = st.sampled_from(list("abcdefgh"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(names, st.one_of(st.none(), names, st.just("x"))), max_size=14))
def test_chains_and_spans_random(spark, staff):
    assert run(spark, staff) == brute(staff)


def test_many_employees_below_one_loop_need_few_rounds(spark):
    """A made-up chart: 500 employees report straight to one of two who report to each other."""
    staff = [("a", "b"), ("b", "a"), *((f"e{i:03}", "a") for i in range(500))]
    df = spark.createDataFrame(staff, "emp_cd string, reports_to string")
    context = spark.sparkContext
    context.setJobGroup("spans", "spans")
    span = {r["node"]: (r["direct_reports"], r["total_reports"])
            for r in span_of_control(manager_edges(df, "emp_cd", "reports_to")).collect()}
    jobs = len(context.statusTracker().getJobIdsForGroup("spans"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert (span["a"], span["b"], span["e000"]) == ((501, 501), (1, 501), (0, 0))
    assert jobs < 90
