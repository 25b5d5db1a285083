"""Named measures evaluated by attributes of related tables, under slicers.

The model relates the tables as patients -> appointments <- doctors,
appointments -> treatments (1:1) -> billing (1:1), and a daily calendar ->
appointments on the visit date. A measure is an aggregate over one fact table
(bills or appointments) evaluated per group of attribute values:

* A bill reaches attributes through its treatment rows, their appointment,
  and that appointment's doctor, patient and calendar day. It counts once in
  each distinct group value it reaches, and under a null group when it
  reaches none, so no bill is lost from a total.
* Slicers (payment_method, hospital_branch, status, insurance_provider) keep
  the facts related to an allowed value: OR within a slicer, AND across them.
  They flow from the one side to the many side and both ways across the
  one-to-one links, so a payment-method slicer narrows appointments too. A
  visit without a bill has a blank payment method.
* A measure with its own condition (collected = payment_status Paid; no-show
  count = status No-show) replaces any slicer or grouping on that column, so
  with the status slicer on Completed the no-show count still counts
  no-shows.

Facts are reduced per join key before meeting the dimension rows, and the
reach of a bill is a distinct set of (treatment_id, group) rows, so the plan
shuffles keys, never pairs. Ratios are unrounded doubles and 0 when the
denominator is 0 or missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, is_chosen, ratio
from careops.functions.sql import with_typed
from careops.sources.tables import Clinic

# Slicers the dashboard offers: column -> table holding it.
SLICERS = {
    "payment_method": "billing",
    "hospital_branch": "doctors",
    "status": "appointments",
    "insurance_provider": "patients",
}

BILL_MEASURES = (
    "total_revenue",
    "revenue_collected",
    "revenue_outstanding",
    "revenue_failed",
    "collection_rate",
)
APPOINTMENT_MEASURES = (
    "total_appointments",
    "no_show_count",
    "completed_count",
    "no_show_rate",
    "completion_rate",
)
MEASURES = BILL_MEASURES + APPOINTMENT_MEASURES

# Attributes by table. Names found in several tables are given as
# "table.column" (for example "doctors.email").
_TABLE_ATTRS = {
    "billing": ("bill_id", "bill_date", "payment_method", "payment_status", "payment_flag"),
    "treatments": ("treatment_id", "treatment_type", "description", "treatment_date"),
    "appointments": (
        "appointment_id", "appointment_date", "appointment_time", "reason_for_visit",
        "status", "month_label",
    ),
    "doctors": (
        "doctor_id", "specialization", "hospital_branch", "years_experience",
        "phone_number", "doctor_name",
    ),
    "patients": (
        "patient_id", "gender", "age", "age_group", "insurance_provider",
        "insurance_number", "contact_number", "address", "date_of_birth",
        "registration_date", "patient_name",
    ),
    "calendar": ("date", "month_year", "month_sort"),
}


def resolve(attr: str) -> tuple[str, str]:
    """(table, column) of an attribute name, plain or `table.column`."""
    if "." in attr:
        table, col = attr.split(".", 1)
        return table, col
    for table, cols in _TABLE_ATTRS.items():
        if attr in cols:
            return table, attr
    raise ValueError(f"unknown attribute {attr!r}")


def _out(attr: str) -> str:
    return attr.replace(".", "_")


def _dim(m: Clinic, table: str) -> DataFrame:
    if table == "doctors":
        return m.doctors.withColumn(
            "doctor_name", F.concat("first_name", F.lit(" "), "last_name")
        )
    if table == "patients":
        return m.patients.withColumn(
            "patient_name", F.concat("first_name", F.lit(" "), "last_name")
        )
    return m.typed(table)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar attributes of a date: month_year ('Jan 2023') and month_sort (202301)."""
    return {
        "date": date,
        "month_year": F.date_format(date, "MMM yyyy"),
        "month_sort": (F.year(date) * 100 + F.month(date)).cast("int"),
    }


def _src(table: str, col: str) -> str:
    """Column name of an attribute in the joined visit rows."""
    return f"{table}__{col}" if table in ("doctors", "patients") else col


def _with_attributes(m: Clinic, base: DataFrame, wanted: set[tuple[str, str]]) -> DataFrame:
    """Appointments, or groups of them, with the requested doctor, patient and calendar attributes.

    Dimensions are left-joined, so an appointment whose doctor or patient is
    unknown keeps its row with null attributes (its own doctor_id stays on the
    appointment; the doctor's attributes, key included, are null). Each
    dimension is one row per key; the optimizer broadcasts it only when its
    measured size allows.
    """
    for table, key in (("doctors", "doctor_id"), ("patients", "patient_id")):
        cols = sorted({c for t, c in wanted if t == table})
        if cols:
            dim = _dim(m, table).select(
                F.col(key).alias("_key"), *[F.col(c).alias(_src(table, c)) for c in cols]
            )
            base = base.join(dim, base[key] == dim["_key"], "left").drop("_key")
    if any(t == "calendar" for t, _ in wanted):
        base = base.withColumns(calendar_columns(F.col("appointment_date")))
    return base


def _slicer_condition(filters: Mapping[str, Sequence], skip: set[str]) -> Column | None:
    conds = [
        is_chosen(_src(SLICERS[c], c), v)
        for c, v in filters.items()
        if c not in skip and SLICERS[c] != "billing"
    ]
    return reduce(lambda a, b: a & b, conds) if conds else None


def _slicer_attrs(filters: Mapping[str, Sequence], skip: set[str]) -> set[tuple[str, str]]:
    return {(SLICERS[c], c) for c in filters if c not in skip and SLICERS[c] != "billing"}


def check_slicers(filters: Mapping[str, Sequence] | None) -> dict[str, list]:
    """The slicers as lists; unknown names are an error."""
    filters = dict(filters or {})
    for c in filters:
        if c not in SLICERS:
            raise ValueError(f"{c!r} is not a slicer; slicers are {sorted(SLICERS)}")
    return {c: list(v) for c, v in filters.items()}


def _bill_measure(name: str) -> tuple[str | None, Column]:
    """(own-filter column, partial aggregate) of a bill measure."""
    amount = F.col("amount")
    status = F.col("payment_status")
    if name == "total_revenue":
        return None, F.sum(amount)
    target = {"revenue_collected": "Paid", "revenue_outstanding": "Pending", "revenue_failed": "Failed"}[name]
    return "payment_status", F.sum(F.when(status == target, amount))


def _bill_values(
    m: Clinic, measures: Sequence[str], by: Sequence[str], filters: dict[str, list], skip: set[str]
) -> DataFrame:
    """Bill measures (plain sums) per group, with slicers on `skip` columns ignored."""
    by = [a for a in by if resolve(a)[1] not in skip]
    cols = {a: resolve(a) for a in by}
    bill_by = [a for a in by if cols[a][0] == "billing"]
    reach_by = [a for a in by if cols[a][0] != "billing"]
    bills = m.billing
    if "payment_method" in filters and "payment_method" not in skip:
        bills = bills.where(is_chosen("payment_method", filters["payment_method"]))
    sums = [_bill_measure(n)[1].alias(n) for n in measures]
    per_treatment = bills.groupBy("treatment_id", *[F.col(cols[a][1]).alias(_out(a)) for a in bill_by]).agg(*sums)

    wanted = {cols[a] for a in reach_by} | _slicer_attrs(filters, skip)
    if not wanted:
        grouped = per_treatment
    else:
        reach = m.treatments.select(
            "treatment_id", "appointment_id", "treatment_type", "description", "treatment_date"
        )
        if any(t != "treatments" for t, _ in wanted):
            visits = _with_attributes(m, m.appointments, wanted)
            reach = reach.join(visits, "appointment_id", "left")
        cond = _slicer_condition(filters, skip)
        if cond is not None:
            reach = reach.where(cond)
        tuples = reach.select(
            "treatment_id", *[F.col(_src(*cols[a])).alias(_out(a)) for a in reach_by]
        ).distinct()
        if reach_by:
            known = reduce(lambda x, y: x | y, [F.col(_out(a)).isNotNull() for a in reach_by])
            found = tuples.where(known)
            if cond is not None:
                # Bills that pass the slicers but reach no group value count
                # under the null group.
                bare = tuples.select("treatment_id").distinct().join(
                    found.select("treatment_id"), "treatment_id", "left_anti"
                )
                found = found.unionByName(bare, allowMissingColumns=True)
            tuples = found
        chosen = [v for c, v in filters.items() if c not in skip and SLICERS[c] != "billing"]
        if cond is not None and all(None in v for v in chosen):
            # Bills without a treatment row reach no doctor, visit or patient: all blank.
            tuples = tuples.unionByName(per_treatment.select("treatment_id").distinct().join(
                m.treatments.select("treatment_id"), "treatment_id", "left_anti"), allowMissingColumns=True)
        how = "inner" if cond is not None else "left"
        grouped = per_treatment.join(tuples, "treatment_id", how)
    out_by = [_out(a) for a in by]
    return grouped.groupBy(*out_by).agg(*[F.sum(n).alias(n) for n in measures])


def visits_by_method(m: Clinic, methods: Sequence) -> DataFrame:
    """Treated visits, and whether one of their bills has a chosen payment method -> appointment_id, paid.

    A treatment without a bill has a blank method. So has a visit without a
    treatment, which isn't listed.
    """
    chosen = F.coalesce(is_chosen("payment_method", methods), F.lit(False))
    bills = m.raw_billing.groupBy("treatment_id").agg(F.max(chosen).alias("paid"))
    return m.raw_treatments.select("treatment_id", "appointment_id").join(bills, "treatment_id", "left").groupBy(
        "appointment_id").agg(F.max(F.coalesce("paid", F.lit(None in methods))).alias("paid"))


def _appointment_values(
    m: Clinic, measures: Sequence[str], by: Sequence[str], filters: dict[str, list], skip: set[str]
) -> DataFrame:
    """Appointment counts per group, with slicers on `skip` columns ignored."""
    by = [a for a in by if resolve(a)[1] not in skip]
    cols = {a: resolve(a) for a in by}
    for a, (t, _) in cols.items():
        if t in ("billing", "treatments"):
            raise ValueError(f"appointment measures cannot be grouped by {a!r}")
    visits = m.appointments
    if "payment_method" in filters and "payment_method" not in skip:
        treated = visits_by_method(m, filters["payment_method"])
        if None in filters["payment_method"]:
            visits = visits.join(treated.where(~F.col("paid")), "appointment_id", "left_anti")
        else:
            visits = visits.join(treated.where("paid"), "appointment_id", "left_semi")
    # Visits are counted per doctor, patient or day before meeting their
    # attributes, so a doctor with very many visits is one row in the join.
    wanted = set(cols.values()) | _slicer_attrs(filters, skip)
    links = {"doctors": "doctor_id", "patients": "patient_id", "calendar": "appointment_date"}
    keys = sorted({links.get(t, c) for t, c in wanted})
    status = {"no_show_count": "No-show", "completed_count": "Completed"}
    counted = visits.groupBy(*keys).agg(*[
        F.count_if(F.col("status") == status[n]).alias(n) if n in status else F.count(F.lit(1)).alias(n)
        for n in measures])
    rows, cond = _with_attributes(m, counted, wanted), _slicer_condition(filters, skip)
    if cond is not None:
        rows = rows.where(cond)
    return rows.groupBy(*[F.col(_src(*cols[a])).alias(_out(a)) for a in by]).agg(*[F.sum(n).alias(n) for n in measures])


def _merge(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Combines per-measure results that share the group columns.

    Each frame has one row per group, so a union followed by a grouping on the
    group columns (nulls form one group) lines the measures up without a join.
    """
    measure_cols = [c for f in frames for c in f.columns if c not in keys]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measure_cols])


def evaluate_measures(
    m: Clinic,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Evaluates named measures per group of `by` attributes under slicers.

    Returns the `by` columns (dots replaced by underscores) and one column per
    measure. Money measures are decimal(22,2) (null when no amount); counts
    are bigint; rates are unrounded doubles.
    """
    filters = check_slicers(filters)
    by = list(by)
    out_by = [_out(a) for a in by]
    for n in measures:
        if n not in MEASURES:
            raise ValueError(f"unknown measure {n!r}; measures are {MEASURES}")
    frames: list[DataFrame] = []

    # A measure with its own condition needs its own pass only where that
    # column is sliced or grouped; all others share one pass per fact table.
    used = set(filters) | {resolve(a)[1] for a in by}

    def passes(values, plain: list[str], own: list[str], column: str) -> list[DataFrame]:
        groups = [(plain, set()), (own, {column})] if column in used else [(plain + own, set())]
        return [values(m, names, by, filters, skip) for names, skip in groups if names]

    wanted = set(measures)
    if "collection_rate" in wanted:
        wanted |= {"total_revenue", "revenue_collected"}
    if wanted & set(APPOINTMENT_MEASURES):
        wanted.add("total_appointments")
    if "no_show_rate" in wanted:
        wanted.add("no_show_count")
    if "completion_rate" in wanted:
        wanted.add("completed_count")
    own_sums = ("revenue_collected", "revenue_outstanding", "revenue_failed")
    frames += passes(_bill_values, [n for n in ("total_revenue",) if n in wanted],
                     [n for n in own_sums if n in wanted], "payment_status")
    frames += passes(_appointment_values, [n for n in ("total_appointments",) if n in wanted],
                     [n for n in ("no_show_count", "completed_count") if n in wanted], "status")

    # Frames of measures with an own condition lack that column when it is a
    # group column: their value repeats across its groups. The full frames
    # fix the groups; reduced ones attach on the group columns they share.
    full = [f for f in frames if all(c in f.columns for c in out_by)]
    reduced = [f for f in frames if not all(c in f.columns for c in out_by)]
    if not full:
        base = "total_revenue" if any(n in BILL_MEASURES for n in measures) else "total_appointments"
        values = _bill_values if base == "total_revenue" else _appointment_values
        full = [values(m, [base], by, filters, set())]
    merged = _merge(full, out_by) if len(full) > 1 else full[0]
    for f in reduced:
        shared = [c for c in out_by if c in f.columns]
        extra = [c for c in f.columns if c not in out_by]
        if shared:
            cond = reduce(lambda x, y: x & y, [merged[c].eqNullSafe(f[c]) for c in shared])
            merged = merged.join(f, cond, "left").select(merged["*"], *[f[c] for c in extra])
        else:
            # A one-row aggregate attached to every group through a constant
            # key; its size is exactly one row.
            one = f.withColumn("_one", F.lit(1))
            merged = merged.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "left").drop("_one")
    exprs: list[Column] = [F.col(c) for c in out_by]
    for n in measures:
        if n in ("total_appointments", "no_show_count", "completed_count"):
            exprs.append(F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n))
        elif n == "no_show_rate":
            exprs.append(ratio(F.coalesce(F.col("no_show_count"), F.lit(0)), F.col("total_appointments")).alias(n))
        elif n == "completion_rate":
            exprs.append(ratio(F.coalesce(F.col("completed_count"), F.lit(0)), F.col("total_appointments")).alias(n))
        elif n == "collection_rate":
            exprs.append(ratio(F.col("revenue_collected"), F.col("total_revenue")).alias(n))
        else:
            exprs.append(F.col(n).cast(SUM_MONEY).alias(n))
    return merged.select(*exprs)


def calendar_table(m: Clinic) -> DataFrame:
    """One row per day from the first to the last readable appointment date."""
    span = m.appointments.agg(
        F.min("appointment_date").alias("lo"), F.max("appointment_date").alias("hi")
    ).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = calendar_columns(F.col("date"))
    return days.select("date", cal["month_year"].alias("month_year"), cal["month_sort"].alias("month_sort"))


def calendar_months(m: Clinic) -> DataFrame:
    """One row per calendar month -> month_sort, month_year."""
    return calendar_table(m).select("month_sort", "month_year").distinct()


def attendance_measures_by_month(m: Clinic) -> DataFrame:
    """Per calendar month: appointments, no-shows, no-show and completion rates."""
    vals = evaluate_measures(
        m,
        ["total_appointments", "no_show_count", "no_show_rate", "completion_rate"],
        by=["month_sort", "month_year"],
    )
    # Months without visits come from the calendar, undated visits from the measures.
    both = calendar_months(m).join(vals, ["month_sort", "month_year"], "full")
    return both.select(
        "month_sort",
        "month_year",
        F.coalesce("total_appointments", F.lit(0)).cast("long").alias("total_appointments"),
        F.coalesce("no_show_count", F.lit(0)).cast("long").alias("no_show_count"),
        F.coalesce("no_show_rate", F.lit(0.0)).alias("no_show_rate"),
        F.coalesce("completion_rate", F.lit(0.0)).alias("completion_rate"),
    )


def revenue_mom_calendar(m: Clinic) -> DataFrame:
    """Per calendar month: revenue dated by appointment and change from the month before."""
    vals = evaluate_measures(m, ["total_revenue"], by=["month_sort", "month_year"])
    months = calendar_months(m)
    rev = months.join(vals, ["month_sort", "month_year"], "left").select(
        "month_sort",
        "month_year",
        F.coalesce("total_revenue", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("revenue"),
    )
    # The calendar has every month of its span, so the previous row is the
    # previous calendar month. One row per month: a global order is cheap.
    prev = F.lag("revenue").over(Window.orderBy("month_sort"))
    return rev.withColumn("mom_pct", ratio(F.col("revenue") - prev, prev))


def revenue_trend(m: Clinic, by: str = "specialization", filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Monthly revenue per value of any attribute, with its change from the month before.

    Every value found under the slicers has a row for each calendar month;
    a month without bills has revenue 0.
    """
    found = evaluate_measures(m, ["total_revenue"], by=[by, "month_sort"], filters=filters).where(
        F.col("month_sort").isNotNull()).select(
        F.col(_out(by)).cast("string").alias("group_value"), "month_sort", "total_revenue")
    span = m.appointments.agg(
        F.trunc(F.min("appointment_date"), "month").alias("lo"), F.max("appointment_date").alias("hi"),
        F.lit(1).alias("_one"))
    month = calendar_columns(F.col("month"))
    # One row holds the calendar's span; each group value spreads over its months.
    months = (
        found.select("group_value").distinct().withColumn("_one", F.lit(1))
        .join(F.broadcast(span), "_one")
        .select("group_value", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
        .select("group_value", month["month_sort"].alias("month_sort"), month["month_year"].alias("month_year"),
                F.lit(0).cast(SUM_MONEY).alias("total_revenue"))
    )
    revenue = months.unionByName(found, allowMissingColumns=True).groupBy("group_value", "month_sort").agg(
        F.max("month_year").alias("month_year"), F.sum("total_revenue").cast(SUM_MONEY).alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("group_value").orderBy("month_sort"))
    return revenue.withColumn("mom_pct", ratio(F.col("revenue") - prev, prev))


def attendance_under_slicers(
    m: Clinic, by: str = "hospital_branch", filters: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Visits and their outcomes per value of a doctor or patient attribute, under the slicers.

    No-shows and completed visits are counted whatever the status slicer allows.
    """
    if resolve(by)[0] not in ("doctors", "patients"):
        raise ValueError(f"{by!r} is no attribute of doctors or patients")
    counts = ["total_appointments", "no_show_count", "completed_count"]
    found = evaluate_measures(m, [*counts, "no_show_rate", "completion_rate"], [by], filters)
    return found.where(F.greatest(*counts) > 0).withColumnRenamed(_out(by), "group_value").withColumn(
        "group_value", F.col("group_value").cast("string"))


def revenue_measures_by_branch(m: Clinic) -> DataFrame:
    """Per hospital branch reached by bills: the five revenue measures."""
    return evaluate_measures(m, list(BILL_MEASURES), by=["hospital_branch"])


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.


def _ratio_sql(num: str, den: str) -> str:
    return f"coalesce(CAST(({num}) AS DOUBLE) * 100 / nullif(CAST(({den}) AS DOUBLE), 0), 0)"


_CALENDAR_CTE = """
, span AS (SELECT min(appointment_date) AS lo, max(appointment_date) AS hi FROM a)
, cal AS (SELECT CAST(g.generate_series AS DATE) AS date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g
          WHERE span.lo IS NOT NULL)
, months AS (SELECT DISTINCT CAST(year(date) * 100 + month(date) AS INTEGER) AS month_sort,
                    strftime(date, '%b %Y') AS month_year FROM cal)
"""

CALENDAR_TABLE_SQL = with_typed(_CALENDAR_CTE + """
SELECT date, strftime(date, '%b %Y') AS month_year, CAST(year(date) * 100 + month(date) AS INTEGER) AS month_sort
FROM cal
""")

REVENUE_MEASURES_BY_BRANCH_SQL = with_typed(f"""
, reach AS (SELECT DISTINCT t.treatment_id, d.hospital_branch
            FROM t JOIN a ON t.appointment_id = a.appointment_id JOIN d ON a.doctor_id = d.doctor_id)
, bg AS (SELECT b.amount, b.payment_status, r.hospital_branch FROM b LEFT JOIN reach r ON b.treatment_id = r.treatment_id)
SELECT hospital_branch, CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(CASE WHEN payment_status = 'Paid' THEN amount END) AS DECIMAL(22,2)) AS revenue_collected,
       CAST(sum(CASE WHEN payment_status = 'Pending' THEN amount END) AS DECIMAL(22,2)) AS revenue_outstanding,
       CAST(sum(CASE WHEN payment_status = 'Failed' THEN amount END) AS DECIMAL(22,2)) AS revenue_failed,
       {_ratio_sql("sum(CASE WHEN payment_status = 'Paid' THEN amount END)", 'sum(amount)')} AS collection_rate
FROM bg GROUP BY hospital_branch
""")

ATTENDANCE_MEASURES_BY_MONTH_SQL = with_typed(_CALENDAR_CTE + f"""
, g AS (SELECT CAST(year(appointment_date) * 100 + month(appointment_date) AS INTEGER) AS month_sort,
               count(*) AS n, count_if(status = 'No-show') AS ns, count_if(status = 'Completed') AS nc
        FROM a GROUP BY 1)
SELECT m.month_sort, m.month_year, coalesce(g.n, 0) AS total_appointments, coalesce(g.ns, 0) AS no_show_count,
       {_ratio_sql('coalesce(g.ns, 0)', 'g.n')} AS no_show_rate, {_ratio_sql('coalesce(g.nc, 0)', 'g.n')} AS completion_rate
FROM months m LEFT JOIN g ON m.month_sort = g.month_sort
UNION ALL
SELECT NULL, NULL, n, ns, {_ratio_sql('ns', 'n')}, {_ratio_sql('nc', 'n')} FROM g WHERE month_sort IS NULL
""")

REVENUE_MOM_CALENDAR_SQL = with_typed(_CALENDAR_CTE + f"""
, reach AS (SELECT DISTINCT t.treatment_id,
                   CAST(year(a.appointment_date) * 100 + month(a.appointment_date) AS INTEGER) AS month_sort
            FROM t JOIN a ON t.appointment_id = a.appointment_id WHERE a.appointment_date IS NOT NULL)
, rev AS (SELECT r.month_sort, sum(b.amount) AS revenue FROM b JOIN reach r ON b.treatment_id = r.treatment_id GROUP BY 1)
, mr AS (SELECT m.month_sort, m.month_year, CAST(coalesce(rev.revenue, 0) AS DECIMAL(22,2)) AS revenue
         FROM months m LEFT JOIN rev ON m.month_sort = rev.month_sort)
SELECT month_sort, month_year, revenue,
       {_ratio_sql('revenue - lag(revenue) OVER (ORDER BY month_sort)', 'lag(revenue) OVER (ORDER BY month_sort)')} AS mom_pct
FROM mr
""")

REVENUE_TREND_UNDER_SLICERS_SQL = with_typed(_CALENDAR_CTE + f"""
, reach AS (SELECT DISTINCT t.treatment_id, d.specialization AS group_value,
                   CAST(year(a.appointment_date) * 100 + month(a.appointment_date) AS INTEGER) AS month_sort
            FROM t JOIN a ON t.appointment_id = a.appointment_id LEFT JOIN d ON a.doctor_id = d.doctor_id
            LEFT JOIN p ON a.patient_id = p.patient_id
            WHERE a.appointment_date IS NOT NULL AND p.insurance_provider IS NULL)
, paid AS (SELECT r.group_value, r.month_sort, b.amount FROM b JOIN reach r ON b.treatment_id = r.treatment_id)
, mr AS (SELECT g.group_value, m.month_sort, m.month_year, CAST(coalesce(sum(paid.amount), 0) AS DECIMAL(22,2)) AS revenue
         FROM (SELECT DISTINCT group_value FROM paid) g CROSS JOIN months m LEFT JOIN paid
           ON paid.group_value IS NOT DISTINCT FROM g.group_value AND paid.month_sort = m.month_sort GROUP BY 1, 2, 3)
SELECT group_value, month_sort, month_year, revenue, {_ratio_sql('revenue - lag(revenue) OVER w', 'lag(revenue) OVER w')} AS mom_pct
FROM mr WINDOW w AS (PARTITION BY group_value ORDER BY month_sort)
""")

ATTENDANCE_UNDER_SLICERS_SQL = f"""
WITH v AS (SELECT DISTINCT a.appointment_id, a.status, d.hospital_branch
           FROM appointments a LEFT JOIN doctors d ON a.doctor_id = d.doctor_id
           LEFT JOIN treatments t ON a.appointment_id = t.appointment_id
           LEFT JOIN billing b ON t.treatment_id = b.treatment_id WHERE b.payment_method IS NULL)
SELECT hospital_branch AS group_value, count(*) AS total_appointments, count_if(status = 'No-show') AS no_show_count,
       count_if(status = 'Completed') AS completed_count, {_ratio_sql("count_if(status = 'No-show')", 'count(*)')} AS no_show_rate,
       {_ratio_sql("count_if(status = 'Completed')", 'count(*)')} AS completion_rate
FROM v GROUP BY 1
"""
