"""A writer and a splittable reader for web archives (WARC 1.1) with one gzip member per record.

Tasks access files through PyArrow, so archives can be on HDFS, S3, GCS or a shared mount.
"""
