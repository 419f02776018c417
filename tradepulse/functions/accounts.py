"""Which account a user id names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The user id that clients send for visitors who aren't signed in.
ANONYMOUS = "anonymous"


def named_account(user_id: Column | str) -> Column:
    """The user id without outer spaces; null when it is null, empty or 'anonymous'."""
    account = F.trim(F.col(user_id) if isinstance(user_id, str) else user_id)
    return F.when(~account.isin("", ANONYMOUS), account)
