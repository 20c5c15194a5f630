"""A warehouse and analytics library for online marketplaces, built on PySpark.

Raw exports are ingested (``bronze``), cleaned (``silver``) and modelled as a star schema with one fact row
per order item (``gold``). ``quality`` validates the star schema, ``plans`` orchestrates the load, and
``measures``, ``reports``, ``geo``, ``models`` and ``streaming`` provide analytics on top of it.
"""

__version__ = "0.2.0"
