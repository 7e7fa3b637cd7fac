"""Incremental and streaming maintenance of the series, bucket, latest-value and trace tables."""
