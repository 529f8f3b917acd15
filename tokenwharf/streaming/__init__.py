"""Structured Streaming versions of the loads and reports.

Transfers can arrive days late and their duplicates later still, and none may be dropped or double-counted. So no
stream uses a watermark: state is persisted in tables, from which a micro-batch reads only the days it touches.
"""
