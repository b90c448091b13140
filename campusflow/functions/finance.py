"""Journal-line mapping of student-account transactions.

An account code is five 4-digit groups separated by single spaces. Character 1
selects the subsidiary, character 6 the restriction, characters 11-12 the
function, 16-19 the department and 21-24 the general-ledger account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subsidiary recoding of account character 1; other digits are kept as they are.
SUBSIDIARY_RECODE = {"6": 7, "7": 6, "2": 9, "5": 9}
# Restriction is 4 when account character 6 is one of these digits, else 5.
RESTRICTED_DIGITS = ("2", "3")


def debit_credit(amount) -> tuple[Column, Column]:
    """Split a signed amount into non-negative debit and credit; the other side is 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    zero = F.lit(0).cast(amount_type())
    debit = F.when(amount > 0, amount).otherwise(zero).cast(amount_type())
    credit = F.when(amount < 0, -amount).otherwise(zero).cast(amount_type())
    return debit, credit


def amount_type() -> str:
    return "decimal(19,2)"


def subsidiary(acct) -> Column:
    acct = F.col(acct) if isinstance(acct, str) else acct
    first = F.substring(acct, 1, 1)
    expr = F.when(acct.isNull(), F.lit(None).cast("int")).when(first == "", F.lit(0))
    for digit, value in SUBSIDIARY_RECODE.items():
        expr = expr.when(first == digit, F.lit(value))
    return expr.otherwise(first.try_cast("int")).cast("int")


def restriction(acct) -> Column:
    acct = F.col(acct) if isinstance(acct, str) else acct
    return F.when(F.substring(acct, 6, 1).isin(*RESTRICTED_DIGITS), F.lit(4)).otherwise(F.lit(5))


def reject_reason(acct) -> Column:
    """'subsidiary' or 'restriction' when character 1 or 6 exists and is not a digit."""
    acct = F.col(acct) if isinstance(acct, str) else acct
    c1 = F.substring(acct, 1, 1)
    c6 = F.substring(acct, 6, 1)
    return (F.when(acct.isNull(), F.lit(None).cast("string"))
            .when((c1 != "") & ~c1.rlike("^[0-9]$"), F.lit("subsidiary"))
            .when((c6 != "") & ~c6.rlike("^[0-9]$"), F.lit("restriction")))
