"""Resolve all spellings of a country to a single member of the country dimension.

Staging treats ``France``, ``en:france``, ``FR`` and ``Frence`` as distinct. This module groups spellings that match
after ignoring language tags, case, accents and punctuation, then applies these rules in priority order:

1. An alias listed in the supplied register, or failing that in ISO 3166, maps to its country if that country
   occurs in the data.
2. A rare name maps to a much more frequent name one edit away, unless it is itself a registered country.
3. An abbreviation maps to the country whose prefix or initials it matches, unless an authority that lists the
   country assigns the abbreviation to another one.

When several countries match, one must clearly outweigh the others. Nothing is dropped: unmatched spellings remain
separate members, marked ``ambiguous`` or ``unresolved``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.cleaning import ACCENT_FOLD_MAP, TEXT_RULES, fold_accents
from larder.functions.keys import surrogate_key
from larder.functions.lists import items, split_distinct_items
from larder.matching.brands import find_typo_pairs
from larder.matching.country_register import load_registered_countries
from larder.operators.rows import stack_variants, top_n_per_key, union_all
from larder.operators.skew import join_lookup
from larder.operators.together import count_distinct_lists, count_rows_per_group
from larder.scratch import materialize
from larder.silver.products import get_latest_rows, read_raw
from larder.sources.inputs import read_optional_input
from larder.sources.schemas import DOUBLE, LONG, TEXT, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

# An abbreviation is merged if its best candidate has at least this share of the total candidate weight.
MIN_CONFIDENCE = 2 / 3

# Typo thresholds: the minimum name length, and the minimum ratio of the correct name's mentions to the typo's.
MIN_TYPO_LETTERS = 5
TYPO_RATIO = 10

# An unregistered name counts as a country if it reaches both this mention count and this share of all mentions.
MIN_MENTIONS = 3
MIN_SHARE = 1 / 2000

# Register matches have ranks 0 and 1. A heuristic match that conflicts with a register is reported but never merged.
_TYPO_RANK, _GUESS_RANK, _DISPUTED_RANK = 2, 3, 4

_LANGUAGE_TAG = r"^[A-Za-z]{2,3}: ?"
_ABBREVIATION = r"^(?:(?:\pL\.?){2}|(?:\p{Lu}\.?){3})$"

COUNTRY_ALIASES = TableSpec(
    "gold",
    "country_aliases",
    StructType(
        [
            column("spelling", TEXT, "Item of a raw country list"),
            column(
                "staged_code",
                TEXT,
                "Member that staging makes of the spelling; null if it cleans to nothing",
            ),
            column("country_sk", TEXT, "MD5 of country_code"),
            column(
                "country_code",
                TEXT,
                "Member that the spelling is merged into; null if it has no letters",
            ),
            column(
                "country_name",
                TEXT,
                "Readable name of that member: its commonest full spelling",
            ),
            column(
                "match_type",
                TEXT,
                "On what grounds it is merged, or else ambiguous, unresolved or unreadable",
            ),
            column(
                "likeliest_name",
                TEXT,
                "For an alias or typo, the country that it most likely stands for",
            ),
            column(
                "confidence",
                DOUBLE,
                "That country's share of the claims of all countries that fit",
            ),
            column("mentions", LONG, "Raw list items with this spelling"),
        ]
    ),
)


def build_country_aliases(
    raw_df: DataFrame,
    overrides: Mapping[str, str] | None = None,
    register: DataFrame | None = None,
) -> DataFrame:
    """Return one row per raw spelling, with its resolved country and match type.

    ``register`` is a table of ``country_name`` and ``abbreviations``, which may be aliases of any length.
    ``overrides`` maps individual spellings to names and takes precedence over all other rules.
    """
    spellings = _get_distinct_spellings(raw_df, overrides or {})
    text, is_short = F.col("text"), F.col("is_short")
    display_name_order = F.struct("is_tagged", -F.col("mentions"), text)
    groups = materialize(
        spellings.filter(F.col("letters").isNotNull())
        .groupBy("letters")
        .agg(
            F.min_by(text, display_name_order).alias("own_name"),
            F.sum("mentions").alias("weight"),
            F.bool_and(is_short).alias("is_abbreviation"),
        )
    )
    countries = groups.filter(~F.col("is_abbreviation")).withColumn(
        "plain", _edit_distance_key(F.col("own_name"))
    )
    register_aliases = _build_register_aliases(
        load_registered_countries(raw_df.sparkSession, register), countries
    )
    registered_names = (
        register_aliases.select("own_name", F.lit(True).alias("is_registered"))
        .dropna()
        .distinct()
    )

    enriched = join_lookup(
        spellings,
        groups.join(registered_names, "own_name", "left"),
        ["letters"],
        spread_by=["spelling"],
    )
    form = F.when(
        F.col("is_abbreviation"), F.upper(F.replace(text, F.lit(".")))
    ).otherwise(F.col("own_name"))
    normalized = materialize(enriched.withColumn("form", form))
    unresolved_forms = (
        normalized.filter(F.isnull("is_registered"))
        .select("form", "letters", "is_abbreviation")
        .distinct()
    )
    resolved = join_lookup(
        normalized,
        materialize(_resolve_aliases(unresolved_forms, countries, register_aliases)),
        ["form"],
        spread_by=["spelling"],
    )

    mention_threshold = max(
        MIN_MENTIONS, MIN_SHARE * (groups.agg(F.sum("weight")).first()[0] or 0)
    )
    is_recognized = F.col("is_registered").isNotNull() | (
        ~F.col("is_abbreviation") & (F.col("weight") >= mention_threshold)
    )
    is_merged = ~F.col("is_overridden") & (F.col("confidence") >= MIN_CONFIDENCE)
    name = F.when(is_merged, F.col("likeliest_name")).otherwise(F.col("form"))
    match_type = (
        F.when(F.isnull("letters"), "unreadable")
        .when(F.col("is_overridden"), "override")
        .when(is_merged & (F.col("rank") == _TYPO_RANK), "typo")
        .when(
            is_merged,
            F.when(F.col("is_abbreviation"), "abbreviation").otherwise("alias"),
        )
        .when(~is_merged, "ambiguous")
        .when(~is_recognized, "unresolved")
        .when(F.col("is_tagged"), "language_tag")
        .when(F.col("spelling") == name, "name")
        .otherwise("variant")
    )
    # Cleaning strips non-Latin names entirely, so fall back to the uppercased name as the code.
    code = F.when(_staged_code(name).rlike("[A-Z]"), _staged_code(name)).otherwise(
        F.upper(name)
    )
    return resolved.withColumns(
        {
            "staged_code": _staged_code(F.col("spelling")),
            "country_sk": surrogate_key(code),
            "country_code": code,
            "country_name": name,
            "match_type": match_type,
        }
    ).select(*COUNTRY_ALIASES.schema.names)


def _staged_code(text: Column) -> Column:
    return F.nullif(TEXT_RULES["countries"].clean(text), F.lit(""))


def _collation_key(text: Column) -> Column:
    """Return a key that ignores case, accents and punctuation, or null if the text has no letters."""
    return F.collate(
        F.when(text.rlike(r"\pL"), F.regexp_replace(text, r"[^\pL\pN]+", "")),
        "UNICODE_CI_AI",
    )


def _edit_distance_key(text: Column) -> Column:
    """Approximate the collation key with an uncollated string suitable for computing edit distance."""
    return F.regexp_replace(
        fold_accents(F.lower(F.upper(text)), ACCENT_FOLD_MAP), r"[^\pL\pN]+", ""
    )


def _get_distinct_spellings(
    raw_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Return distinct spellings with their untagged, whitespace-normalized ``text`` and ``letters`` collation key."""
    spelling_counts = (
        raw_df.select(F.explode(items("countries")).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    trimmed = F.trim(F.regexp_replace("spelling", r"[\h\v]+", " "))
    override_map = F.create_map(
        *[F.lit(part) for entry in overrides.items() for part in entry]
    ).cast("map<string, string>")
    override = F.try_element_at(override_map, trimmed)
    text = F.coalesce(override, F.regexp_replace(trimmed, _LANGUAGE_TAG, ""))
    return materialize(
        spelling_counts.select(
            "spelling",
            F.col("count").alias("mentions"),
            text.alias("text"),
            _collation_key(text).alias("letters"),
            trimmed.rlike(_LANGUAGE_TAG).alias("is_tagged"),
            (text.rlike(_ABBREVIATION) & text.rlike(r"^\p{IsLatin}")).alias("is_short"),
            override.isNotNull().alias("is_overridden"),
        )
    )


def _build_register_aliases(registered: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the ``letters`` key of each alias per authority, with its country's ``own_name`` and ``weight`` if found.

    A registered name that is missing from the data is matched to an unregistered name one edit away.
    """
    name = F.col("country_name")
    exact_matches = materialize(
        registered.withColumn("letters", _collation_key(name)).join(
            countries, "letters", "left"
        )
    )
    unmatched = exact_matches.filter(F.isnull("own_name")).select(
        "authority", "abbreviations", _edit_distance_key(name).alias("variant_name")
    )
    unregistered = countries.join(
        exact_matches.select("own_name"), "own_name", "left_anti"
    )
    name_counts = unregistered.select("plain", "weight").union(
        unmatched.select("variant_name", F.lit(0)).distinct()
    )
    pairs = find_typo_pairs(name_counts, MIN_TYPO_LETTERS).withColumnRenamed(
        "main_name", "plain"
    )
    fuzzy_matches = unmatched.join(pairs, "variant_name").join(unregistered, "plain")
    columns = [
        "authority",
        F.explode_outer("abbreviations").alias("alias"),
        "own_name",
        "weight",
    ]
    aliases = exact_matches.select(columns).union(fuzzy_matches.select(columns))
    return materialize(
        aliases.withColumn("letters", _collation_key(F.col("alias")))
        .drop("alias")
        .distinct()
    )


def _resolve_aliases(
    forms: DataFrame, countries: DataFrame, register_aliases: DataFrame
) -> DataFrame:
    """Pick the most likely country among each matched form's highest-priority candidates, with a confidence score."""
    register_matches = forms.join(register_aliases, "letters")
    candidates = [
        register_matches.select(
            "form", F.col("authority").alias("rank"), "own_name", "weight"
        ).dropna(),
        _find_typo_candidates(countries)
        .join(forms, "form", "left_semi")
        .withColumn("rank", F.lit(_TYPO_RANK)),
        _find_abbreviation_candidates(
            forms, countries, register_matches, register_aliases
        ),
    ]
    scored = (
        union_all(candidates)
        .groupBy("form", "rank")
        .agg(
            F.min_by("own_name", F.struct(-F.col("weight"), "own_name")).alias(
                "likeliest_name"
            ),
            F.when(F.col("rank") < _DISPUTED_RANK, F.max("weight") / F.sum("weight"))
            .otherwise(0)
            .alias("confidence"),
        )
    )
    return top_n_per_key(scored, ["form"], ["rank"], 1, "place").drop("place")


def _find_typo_candidates(countries: DataFrame) -> DataFrame:
    """Pair each rare name (``form``) with the much more frequent names one edit away."""
    pairs = find_typo_pairs(countries.select("plain", "weight"), MIN_TYPO_LETTERS)
    likely_typos = pairs.filter(
        F.col("main_products") >= TYPO_RATIO * F.col("variant_products")
    )
    variant_names = countries.select(
        F.col("plain").alias("variant_name"), F.col("own_name").alias("form")
    )
    main_names = countries.withColumnRenamed("plain", "main_name")
    return (
        likely_typos.join(variant_names, "variant_name")
        .join(main_names, "main_name")
        .select("form", "own_name", "weight")
    )


def _find_abbreviation_candidates(
    forms: DataFrame,
    countries: DataFrame,
    register_matches: DataFrame,
    register_aliases: DataFrame,
) -> DataFrame:
    """Pair each abbreviation (``form``) with its candidate countries and the ``rank`` of each match.

    A candidate's weight is its mention count times the frequency of the abbreviation style, defined as
    the share of countries whose abbreviation in that style occurs in the data.
    """
    name = F.upper("own_name")
    initials = F.array_join(
        F.regexp_extract_all(name, F.lit(r"(?<![\pL\pM])\pL"), 0), ""
    )
    styles = {
        "two_letters": F.substring(name, 1, 2),
        "three_letters": F.substring(name, 1, 3),
        "initials": initials,
    }
    abbreviations = stack_variants(
        "style", {style: {"form": form} for style, form in styles.items()}
    )
    generated = countries.select(abbreviations, "own_name", "weight").filter(
        F.length("form") > 1
    )
    joined = generated.join(
        forms.filter("is_abbreviation").select("form", "is_abbreviation"),
        "form",
        "left",
    )
    style_frequencies = joined.groupBy("style").agg(
        (F.count("is_abbreviation") / F.count("*")).alias("custom")
    )
    candidates = joined.filter("is_abbreviation").join(style_frequencies, "style")
    candidates = materialize(
        candidates.select(
            "form", "own_name", (F.col("weight") * F.col("custom")).alias("weight")
        )
    )
    with_authority = candidates.join(
        register_aliases.select("own_name", "authority").distinct(), "own_name"
    )
    disputed = with_authority.join(
        register_matches.select("form", "authority"), ["form", "authority"], "left_semi"
    )
    ranks = disputed.select(
        "form", "own_name", F.lit(_DISPUTED_RANK).alias("rank")
    ).distinct()
    return candidates.join(ranks, ["form", "own_name"], "left").fillna(
        {"rank": _GUESS_RANK}
    )


def summarize_merged_countries(raw_df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each merged country listed by a staged product, with its product and staged member counts."""
    list_counts = materialize(
        count_distinct_lists(get_latest_rows(raw_df), split_distinct_items("countries"))
    )
    valid_aliases = aliases.filter(F.col("country_code").isNotNull())
    product_counts = count_rows_per_group(
        list_counts, valid_aliases.select("spelling", "country_code")
    ).toDF("country_code", "product_count")
    countries = valid_aliases.groupBy("country_sk", "country_code").agg(
        F.min_by("country_name", F.struct(-F.col("mentions"), "country_name")).alias(
            "country_name"
        ),
        F.count("*").alias("spellings"),
        F.count_distinct("staged_code").alias("staged_members"),
        F.bool_or(~F.col("match_type").isin("ambiguous", "unresolved")).alias(
            "is_resolved"
        ),
    )
    return countries.join(product_counts, "country_code").select(
        *countries.columns[:-1], "product_count", "is_resolved"
    )


def harmonize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold alias table that maps every spelling of a country to one dimension member."""
    register = read_optional_input(spark, data_dir, "country_register")
    aliases = build_country_aliases(read_raw(spark, data_dir), register=register)
    return Warehouse.for_trial(spark).replace(COUNTRY_ALIASES, aliases)


def dim_country_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the harmonized country dimension: one row per country, with its distinct product count."""
    return summarize_merged_countries(
        read_raw(spark, data_dir), harmonize_countries(spark, data_dir)
    )
