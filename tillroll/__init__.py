"""tillroll: retail purchase analytics and purchase-prediction training on Spark.

The package works on three tables of a fashion shop: the product catalogue
(``articles``), the customer register (``customers``) and the purchase log
(``purchases``).  Every job is a lazy DataFrame plan; only small, bounded
artefacts (vocabularies, model weights, scalar statistics) reach the driver.

Sub-packages:

* ``sources``   - declared schemas, readers, CSV round trip, validation, sampling
* ``functions`` - column-level helpers (day parsing, keys, rounding, draws)
* ``operators`` - DataFrame -> DataFrame building blocks (profiling, sales,
  distributions, cleaning, point-in-time features)
* ``models``    - purchase classifiers (bagged trees, boosted trees, two towers)
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming`` - incremental ingestion and upserts
"""

__all__ = ["session"]
