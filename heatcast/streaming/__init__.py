"""Incremental maintenance of the hourly load table from arriving readings."""
