"""Read-only audits of the source tables, the target table and the impact of a load."""
