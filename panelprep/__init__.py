"""panelprep: Spark-native cleaning, repair and modelling of messy panel data.

A panel holds repeated rows per entity (for example one row per customer per
month).  The package offers composable operators that run entirely on Spark
SQL expressions, windows, joins and MLlib:

* ``panelprep.functions``  scalar ``Column -> Column`` parsers and predicates;
* ``panelprep.operators``  table operators: per-entity statistics, ordered
  fills, robust outlier masks, sampling, features, metrics and models;
* ``panelprep.sources``    CSV loading and header validation;
* ``panelprep.plans``      the credit-panel jobs composed from the operators;
* ``panelprep.streaming``  incremental versions of the jobs.
"""

from panelprep.config import ScaleConfig

__all__ = ["ScaleConfig"]
