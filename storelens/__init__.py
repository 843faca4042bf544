"""storelens: retail recommendation and customer analytics on Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame, over all customers at
once.  ``storelens.jobs`` binds the operators to the shop's stored tables.
"""

from storelens.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]
