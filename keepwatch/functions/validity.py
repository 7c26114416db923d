"""Validation rules for subscriber records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepwatch.schema import VALID_RANGES, SUBSCRIBER_TYPES

# Churn label values accepted by lenient parsing, after trimming and lowercasing.
CHURNED_LABELS = ("yes", "true", "1", "si", "sí")
RETAINED_LABELS = ("no", "false", "0")

_IS_MISSING = {
    name: (
        f"({name} IS NULL OR isnan({name}))"
        if data_type == "double"
        else f"{name} IS NULL"
    )
    for name, data_type in SUBSCRIBER_TYPES.items()
}
_ANY_MISSING = " OR ".join(_IS_MISSING.values())
_INVALID_LABEL = "churned NOT IN ('Yes', 'No')"
_OUT_OF_RANGE = {
    name: f"({name} < {low} OR {name} > {high})"
    for name, (low, high) in VALID_RANGES.items()
}


def is_missing(col_name: str) -> Column:
    """Return whether a subscriber column is null or NaN."""
    return F.expr(_IS_MISSING[col_name])


def has_bad_label() -> Column:
    """Return whether ``churned`` is anything other than exactly Yes or No. Null if the label is null."""
    return F.expr(_INVALID_LABEL)


def is_out_of_range(col_name: str) -> Column:
    """Return whether a column is outside its valid range. Null if the value is null."""
    return F.expr(_OUT_OF_RANGE[col_name])


def record_rejection_reason() -> Column:
    """Return the first failed validation rule: null_value, bad_churned or range:<column>. Null for valid records."""
    cases = " ".join(
        f"WHEN {condition} THEN 'range:{name}'"
        for name, condition in _OUT_OF_RANGE.items()
    )
    return F.expr(
        f"CASE WHEN {_ANY_MISSING} THEN 'null_value' WHEN {_INVALID_LABEL} THEN 'bad_churned' {cases} END"
    )


def is_legal() -> Column:
    """Return whether a record passes all validation rules. Never null."""
    return record_rejection_reason().isNull()


def update_rejection_reason() -> Column:
    """Return an update's first failed record rule, else undated if ``changed_at`` is null. Null for valid updates."""
    return F.coalesce(
        record_rejection_reason(), F.expr("IF(changed_at IS NULL, 'undated', NULL)")
    )


def churn_flag() -> Column:
    """Encode the churn label as 1 for Yes, 0 for No and null otherwise."""
    return F.expr("CASE churned WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END")


def lenient_churn_flag() -> Column:
    """Encode common churn label variants as 1 or 0, ignoring case and surrounding whitespace. Null otherwise."""
    normalized_label = F.lower(
        F.regexp_replace(F.col("churned").cast("string"), r"(?U)\A\s+|\s+\z", "")
    )
    return F.when(normalized_label.isin(*CHURNED_LABELS), 1).when(
        normalized_label.isin(*RETAINED_LABELS), 0
    )
