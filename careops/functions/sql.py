"""Building blocks of the reference SQL that states what several jobs return.

The SQL runs in DuckDB over the raw tables registered as views under their
table names (patients, doctors, appointments, treatments, billing). It is
written in the plain relational form (literal joins, correlated subqueries,
global windows) so that it checks the DataFrame plans independently.
DuckDB's decimal division yields doubles, so every rounded ratio is done in
integer arithmetic: round_half_up(a / b) = (2a + b) // (2b) for a, b >= 0.
"""

from __future__ import annotations

_MONEY_RE = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def money_sql(col: str) -> str:
    """Money text to DECIMAL(12,2), null when unreadable."""
    t = f"replace(trim({col}), ',', '')"
    return f"(CASE WHEN regexp_matches({t}, '{_MONEY_RE}') THEN TRY_CAST({t} AS DECIMAL(12,2)) END)"


def date_sql(col: str) -> str:
    """Date text, trimmed, as yyyy-MM-dd; anything else null."""
    return f"TRY_CAST(TRY_STRPTIME(trim({col}), '%Y-%m-%d') AS DATE)"


# Typed forms of the five raw tables, as common table expressions.
TYPED = f"""
p AS (SELECT patient_id, first_name, last_name, gender, {date_sql('date_of_birth')} AS date_of_birth,
             contact_number, address, {date_sql('registration_date')} AS registration_date,
             insurance_provider, insurance_number, email, age, age_group FROM patients),
d AS (SELECT * FROM doctors),
a AS (SELECT appointment_id, patient_id, doctor_id, {date_sql('appointment_date')} AS appointment_date,
             appointment_time, reason_for_visit, status FROM appointments),
t AS (SELECT treatment_id, appointment_id, treatment_type, description, {money_sql('cost')} AS cost,
             {date_sql('treatment_date')} AS treatment_date FROM treatments),
b AS (SELECT bill_id, patient_id, treatment_id, {date_sql('bill_date')} AS bill_date,
             {money_sql('amount')} AS amount, payment_method, payment_status FROM billing)
"""


def with_typed(body: str) -> str:
    """A full statement: the typed tables, then `body` (more CTEs may follow a comma)."""
    return f"WITH {TYPED} {body}"


def cents(expr: str) -> str:
    return f"CAST(ROUND(({expr}) * 100) AS HUGEINT)"


def avg_money_sql(total: str, n: str) -> str:
    """round_half_up(total / n, 2) as DECIMAL(22,2); null when n is 0."""
    c = cents(total)
    return (
        f"(CASE WHEN ({n}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
        f"CAST(CAST((2 * {c} + ({n})) // (2 * ({n})) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) END)"
    )


def pct_count_sql(part: str, whole: str) -> str:
    """round_half_up(part * 100 / whole, 1) of counts as DECIMAL(10,1)."""
    return (
        f"(CASE WHEN ({whole}) = 0 THEN NULL ELSE CAST(CAST((2000 * CAST({part} AS HUGEINT) + ({whole})) "
        f"// (2 * CAST({whole} AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS DECIMAL(10,1)) END)"
    )


def pct_money_sql(part: str, whole: str) -> str:
    """round_half_up(part * 100 / whole, 1) of money, sign-aware, as DECIMAL(10,1)."""
    pc, wc = cents(part), cents(whole)
    mag = f"(2000 * abs({pc}) + abs({wc})) // (2 * abs({wc}))"
    return (
        f"(CASE WHEN ({whole}) IS NULL OR ({whole}) = 0 OR ({part}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({pc}) * sign({wc}) * {mag} AS DECIMAL(38,0)) / 10 AS DECIMAL(10,1)) END)"
    )
