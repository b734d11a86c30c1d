"""tessera: Spark-native feature engineering for event logs and wide, sparse measurement tables.

The package turns raw mobile event logs and very wide production measurement tables into
model-ready feature tables, and trains, tunes and scores tree models on them with MLlib.

Layout:

* ``sources``   - reading and writing tables (Parquet/CSV), typed ingest with quarantine,
                  time-window storage.
* ``functions`` - column-expression builders: scalar helpers and row-wise reductions over
                  wide rows.
* ``operators`` - DataFrame -> DataFrame operators: column pruning, joins, aggregations,
                  encoders, binning, global ordering and models.
* ``plans``     - end-to-end jobs that read a folder of tables and return a result table.
* ``streaming`` - incremental jobs: streaming profiles, window assignment and upserts.
"""

__version__ = "0.1.0"
