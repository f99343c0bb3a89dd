"""Storage-occupancy analytics over daily block-replica snapshots, on Spark.

The input is a daily dump of which data block is stored on which storage node.
The library answers two kinds of question with DataFrame operators:

* stock -- how much is stored, grouped by any choice of keys, measures and
  aggregate functions (:mod:`stockflow.operators.stock`);
* flow -- how much arrived at and left each node per N-day interval
  (:mod:`stockflow.operators.delta`).

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans it and nothing runs row by row in Python.
"""

__version__ = "0.1.0"
