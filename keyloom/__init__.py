"""keyloom: a Spark engine for loading, validating and recovering keyed tables.

Uploads of headerless CSV are validated line by line against declarative
table specs (``keyloom.spec``), reduced to the newest row per key and
upserted into the stored tables; accepted lines are archived by run, each
run is logged in a ledger, and tables are backed up to Avro so that any
backed-up run can be restored.
"""

__version__ = "0.1.0"
