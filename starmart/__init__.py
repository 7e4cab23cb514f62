"""starmart: a Spark-native retail sales warehouse.

Flat pet-store sales files are loaded into a typed raw table, reshaped into a
star schema with deterministic surrogate keys, and published as analytic
reports. Every step is a DataFrame transformation that Spark plans, partitions
and shuffles; nothing is collected to the driver except bounded samples and
single-row scalars.
"""

__version__ = "0.1.0"
