"""Every job and analysis as a function of `(spark, data_dir)`.

`data_dir` holds a read-only snapshot of the tables as `<name>.parquet`. Jobs that write data use a
new warehouse in the shared scratch folder, initialized from the snapshot.
Jobs that need a model use the stubs in `callaudit.models.stand_ins`.
"""
