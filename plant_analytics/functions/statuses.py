"""Status tests used by several reports.

The management reports compare labels exactly, case and spaces included, so
``'delayed'`` is not ``'Delayed'``. The cleaning helper exists for the few
reports that are specified on trimmed, case-folded labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(c: Column | str) -> Column:
    """Label trimmed of surrounding spaces and lower-cased (Unicode-aware)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_late_purchase(status: str = "Purchase_Status", received: str = "Received_Date",
                     expected: str = "Expected_Date") -> Column:
    """A purchase line is late when its status contains 'Late' (case-sensitive)
    or it was received after the expected date.

    Three-valued: an open line (NULL received date) is late only through its
    status; otherwise the result is NULL, which counting treats as not late.
    """
    return F.col(status).contains("Late") | (F.col(received) > F.col(expected))
