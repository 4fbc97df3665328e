"""Ready-made analyses. Each module holds DataFrame-level steps plus jobs of ``(spark, data_dir)``
that read the raw tables from ``data_dir`` and return the result."""
