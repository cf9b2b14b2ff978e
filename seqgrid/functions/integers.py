"""Column expressions for integers typed as text and for single-integer checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Values are 64-bit; every rule that
could overflow uses the ``try_`` arithmetic and turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace separate tokens.  Java's \S is the complement of
# [ \t\n\x0B\f\r] exactly, so U+00A0 and other Unicode spaces stay in a token.
TOKEN_PATTERN = r"\S+"

# An integer token: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT32_MAX = 2147483647
INT64_MAX = 9223372036854775807
INT64_MIN = -9223372036854775808

# Perfect numbers that fit in signed 64 bits (even perfect numbers 2^(p-1)(2^p - 1)).
PERFECT_NUMBERS = [6, 28, 496, 8128, 33550336, 8589869056, 137438691328, 2305843008139952128]

# Numbers equal to the sum of the factorials of their decimal digits, with the
# exercises' convention that 0 qualifies.
STRONG_NUMBERS = [0, 1, 2, 145, 40585]

FIB_MAX_N = 92


def idiv(a: Column, b) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def tokens(text: Column) -> Column:
    """Whitespace-separated tokens of a text column; NULL stays NULL."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def parse_int(token: Column) -> Column:
    """A token read as a signed 64-bit integer, or NULL if it is not one."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def canonical(value: Column) -> Column:
    """Canonical decimal text of an integer, with NULL written as ``NULL``."""
    return F.coalesce(value.cast("string"), F.lit("NULL"))


def parity(value: Column) -> Column:
    """'even' or 'odd'; ``%`` keeps the sign, so odd is tested as non-zero."""
    return F.when(value % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def binary_digits(value: Column) -> Column:
    """Base-2 digits, most significant first; '' for negatives, '0' for zero."""
    return F.when(value > 0, F.bin(value)).when(value == 0, F.lit("0")).otherwise(F.lit(""))


def digit_sum(value: Column) -> Column:
    """Sum of the decimal digits for positive values, 0 otherwise.

    A long has at most 19 digits, so the sum is unrolled into 19 integral
    divisions that code generation compiles into straight-line code.
    """
    digits = [idiv(value, 10 ** i) % 10 for i in range(19)]
    total = digits[0]
    for d in digits[1:]:
        total = total + d
    return F.when(value > 0, total.cast("int")).otherwise(F.lit(0))


def is_perfect(value: Column) -> Column:
    return value.isin(PERFECT_NUMBERS)


def is_strong(value: Column) -> Column:
    return value.isin(STRONG_NUMBERS)


def _fibonacci_table() -> list[int]:
    table = [0, 1]
    while len(table) <= FIB_MAX_N:
        table.append(table[-1] + table[-2])
    return table


def fibonacci(n: Column) -> Column:
    """fib(n) = n for n <= 1, exact while it fits 64 bits (n <= 92), NULL beyond.

    The 93 representable values are a constant array built once on the
    driver from the recurrence, so each row is one array lookup.
    """
    table = F.array(*[F.lit(v).cast("bigint") for v in _fibonacci_table()])
    return (F.when(n <= 1, n)
            .when(n <= FIB_MAX_N, F.element_at(table, (n + 1).cast("int"))))


def exact_power(base: Column, exponent: Column) -> tuple[Column, Column]:
    """(status, result) of base ** exponent in exact 64-bit arithmetic.

    Exponentiation by squaring over at most 63 bits of the exponent, each
    product through ``try_multiply`` so overflow is seen instead of wrapped.
    Bases -1, 0 and 1 never overflow and are answered directly, which also
    keeps huge exponents from reaching the loop.
    """
    trivial = base.isin(-1, 0, 1)
    trivial_result = (F.when(base == 1, F.lit(1).cast("bigint"))
                      .when(base == 0, F.lit(0).cast("bigint"))
                      .otherwise(F.when(exponent % 2 == 0, F.lit(1)).otherwise(F.lit(-1)).cast("bigint")))
    # |base| >= 2 overflows for any exponent above 63.
    state = F.aggregate(
        F.sequence(F.lit(0), F.lit(5)),
        F.struct(F.lit(1).cast("bigint").alias("acc"), base.alias("sq"), F.lit(False).alias("bad")),
        lambda s, i: _square_step(s, i, exponent),
    )
    looped = F.when(exponent <= 63, state)
    status = (F.when(exponent < 1, F.lit("bad_exponent"))
              .when(trivial, F.lit("ok"))
              .when(looped.isNull() | looped["bad"], F.lit("overflow"))
              .otherwise(F.lit("ok")))
    result = (F.when(status != "ok", F.lit(None).cast("bigint"))
              .when(trivial, trivial_result)
              .otherwise(looped["acc"]))
    return status, result


def _square_step(s: Column, i: Column, exponent: Column) -> Column:
    bit_set = F.call_function("shiftright", exponent, i) % 2 == 1
    higher = F.call_function("shiftright", exponent, i + 1) > 0
    acc = F.when(bit_set, F.try_multiply(s["acc"], s["sq"])).otherwise(s["acc"])
    sq = F.when(higher, F.try_multiply(s["sq"], s["sq"])).otherwise(s["sq"])
    bad = s["bad"] | acc.isNull() | sq.isNull()
    return F.struct(F.coalesce(acc, F.lit(0).cast("bigint")).alias("acc"),
                    F.coalesce(sq, F.lit(0).cast("bigint")).alias("sq"),
                    bad.alias("bad"))
