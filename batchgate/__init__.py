"""Ledger-driven batch processing on PySpark.

Raw-layer ("bronze") jobs report each load to a completion ledger. A gate launches a refined-layer
("silver") job for a business date once every load it requires has succeeded, records the launch
in a trigger ledger, and reports the batches that miss their SLA deadline.
"""

__version__ = "0.2.0"
