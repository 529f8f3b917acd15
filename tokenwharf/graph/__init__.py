"""Graph algorithms on the network of transfers between addresses.

The algorithms run as iterative joins and aggregations. Their state is checkpointed to Parquet tables in the shared
directory, which keeps query plans short and means that losing an executor only reruns its active tasks.
"""
