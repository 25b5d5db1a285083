"""careops: clinic-operations analytics on Spark.

Raw exports of patients, doctors, appointments, treatments and bills are
typed, checked for integrity, and turned into revenue, attendance and patient
reports, a flat reporting view, filterable measures and dashboard datasets.
Every job is a DataFrame plan, so Catalyst and AQE choose the physical
strategy on a laptop and on a cluster alike.
"""

from careops.sources.tables import Clinic, TABLES, read_raw

__all__ = ["Clinic", "TABLES", "read_raw"]
