"""Utilities that keep results exact and partitions balanced under data skew.

They collect input statistics before choosing a plan, so calling one triggers Spark jobs. Key
columns must not be null.
"""
