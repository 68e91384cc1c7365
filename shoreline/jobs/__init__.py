"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the lake's
input tables as Parquet (``landings``, ``event_records``, ``event_lines``,
``array_files``, ``year_records``, ``feed_sources``, ``sku_catalog``), and
returns a DataFrame. Jobs that must write zones do so in a fresh folder under
the session's work root (see :mod:`shoreline.session`).
"""
