"""Area-based civic analytics on Spark DataFrames.

Complaint records are tagged by geographic group through a many-to-many area
bridge, turned into yearly and per-capita rates, compared with population
make-up per district, summarised, joined into modelling panels, profiled,
prepared and modelled, and forecast as yearly series.  Every operator takes and
returns Spark DataFrames and keeps row-level work on the executors.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
