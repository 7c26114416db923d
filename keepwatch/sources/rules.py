"""Business rules (genre offers and risk thresholds), loaded from the first source with a valid document."""

import http.client
import logging
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keepwatch import files
from keepwatch.errors import NoUsableRulesError
from keepwatch.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from keepwatch.runtime import create_local_df
from keepwatch.schema import INPUT_TYPES, to_ddl

logger = logging.getLogger(__name__)

OFFER_TYPES = {
    "favorite_genre": "string",
    "genre_priority_score": "double",
    "campaign": "string",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPES = {
    "string": "^STRING",
    "int": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_SOURCES_PER_FETCH = 32
_HTTP_TIMEOUT_SECONDS = 5


@dataclass(frozen=True)
class BusinessRules:
    """A valid, parsed rules document."""

    try_order: int
    version: str | None
    offers: tuple[tuple[str | None, float | None, str | None], ...]
    thresholds: RiskThresholds
    body: str

    def offer_table(self, spark: SparkSession) -> DataFrame:
        """Return the genre offers in document order, with a 0-based ``entry_no``."""
        rows = [(index, *offer) for index, offer in enumerate(self.offers)]
        return create_local_df(spark, rows, to_ddl({"entry_no": "int"} | OFFER_TYPES))


def _variant_struct_ddl(names: Iterable[str]) -> str:
    """Build DDL for a struct of variants, so a type mismatch affects only that field. Unlisted fields are skipped."""
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def _cast_variant_sql(variant: str, dtype: str) -> str:
    """Build SQL that casts a variant to ``dtype``, or yields null if its JSON type is incompatible."""
    type_matches = f"schema_of_variant({variant}) RLIKE '{_JSON_TYPES[dtype]}'"
    return f"IF({type_matches}, try_variant_get({variant}, '$', '{dtype}'), NULL)"


def _part(name: str, dtype: str) -> str:
    return f"from_json(body, 'struct<{name}: {dtype}>').{name}"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON body, adding a ``usable`` flag and the ``version``, ``offers`` and ``thresholds`` columns."""
    # The JSON parser stops after the first value. Append a sentinel to verify that the whole body was consumed.
    wrapped = F.concat(F.lit("["), "body", F.lit(', {"end_of_text": true}]'))
    parsed_df = documents.withColumn(
        "parts",
        F.from_json(
            wrapped, f"array<{_variant_struct_ddl(['end_of_text'])}>", _STRICT_JSON
        ),
    )

    # Each entry is parsed from its raw text. The variant is only used to detect entries that are JSON strings.
    entries_sql = f"""zip_with(
        {_part("genre_priority", "array<string>")},
        coalesce(try_cast({_part("genre_priority", "variant")} AS ARRAY<VARIANT>), array()),
        (text, whole) -> IF(schema_of_variant(whole) = 'STRING', NULL, from_json(text, '{_variant_struct_ddl(OFFER_TYPES)}')))"""
    offer_sql = ", ".join(
        f"{_cast_variant_sql(f'entry.{name}', dtype)} AS {name}"
        for name, dtype in OFFER_TYPES.items()
    )
    defaults = asdict(DEFAULT_THRESHOLDS)
    risk_sql = _part("risk_rules", _variant_struct_ddl(defaults))
    thresholds = [
        f"coalesce({_cast_variant_sql(f'{risk_sql}.{name}', 'int')}, {defaults[name]}) AS {name}"
        for name in defaults
    ]
    return parsed_df.selectExpr(
        *documents.columns,
        r"(body RLIKE r'\A\s*\{' AND size(parts) = 2 AND get(parts, 1).end_of_text IS NOT NULL) IS TRUE AS usable",
        f"{_cast_variant_sql(_part('version', 'variant'), 'string')} AS version",
        f"transform({entries_sql}, entry -> struct({offer_sql})) AS offers",
        f"struct({', '.join(thresholds)}) AS thresholds",
    )


def _iter_sources_by_priority(parsed_df: DataFrame) -> Iterator[Row]:
    """Yield sources by ``try_order``, one page at a time, since most callers stop at the first valid one."""
    remaining_df = parsed_df = parsed_df.withColumn(
        "body", F.expr("IF(usable, body, NULL)")
    )
    while True:
        page = remaining_df.orderBy("try_order").limit(_SOURCES_PER_FETCH).collect()
        yield from page
        if len(page) < _SOURCES_PER_FETCH:
            return
        remaining_df = parsed_df.where(F.col("try_order") > page[-1].try_order)


def iter_valid_rules(documents: DataFrame) -> Iterator[BusinessRules]:
    """Yield valid rules documents in priority order. Warns about invalid ones and raises if none is valid."""
    found = False
    for source in _iter_sources_by_priority(parse_documents(documents)):
        if source.usable:
            found = True
            offers = tuple(tuple(offer) for offer in source.offers or ())
            thresholds = RiskThresholds(**source.thresholds.asDict())
            if not thresholds.are_in_order():
                logger.warning(
                    "Rules source %s has inverted thresholds, so a band is empty.",
                    source.try_order,
                )
            yield BusinessRules(
                source.try_order, source.version, offers, thresholds, source.body
            )
        else:
            logger.warning(
                "Skipped rules source %s (%s): not a JSON object.",
                source.try_order,
                source.origin,
            )
    if not found:
        raise NoUsableRulesError(
            "No source of business rules gave a well-formed JSON object."
        )


def fetch_rules(spark: SparkSession, source: str) -> BusinessRules | None:
    """Load rules from a file path or HTTP URL. Warns and returns None if the document is unavailable or invalid."""
    documents = create_local_df(
        spark,
        [(0, source, _fetch(spark, source))],
        to_ddl(INPUT_TYPES["rule_documents"]),
    )
    try:
        return next(iter_valid_rules(documents))
    except NoUsableRulesError:
        return None


def _fetch(spark: SparkSession, source: str) -> str | None:
    try:
        if source.startswith(("http://", "https://")):
            with urllib.request.urlopen(
                source, timeout=_HTTP_TIMEOUT_SECONDS
            ) as response:
                return response.read().decode("utf-8-sig")
        return files.read_text(spark, source)
    except (
        OSError,
        ValueError,
        http.client.HTTPException,
        Py4JJavaError,
        PySparkException,
    ) as exc:
        logger.warning("Rules source %s did not answer: %s", source, type(exc).__name__)
        return None
