"""Parse ingredient labels into trees.

A label such as ``Filling 30% (sugar, _milk_ (4,5%)), E330`` is split into tokens, each including its trailing
separators. Running sums over the brackets give a token's depth, and a window function finds its parent. All
windows are partitioned by product, so they reuse the partitioning from staging and add no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from larder.silver.products import read_staged

_SEPARATORS = ",;()[]{} "

# A comma between digits followed by a percent sign or a unit is a decimal comma, not a separator.
_UNIT = r"(?:[kmµ]?g|[cm]?l)\b"
_TEXT = rf"(?:[^,;()\[\]{{}}]++|(?<=\d),(?=\d++\h?(?:%|{_UNIT})))*+"

# A token ends in either closing or opening brackets, never both, so that ") (" starts a new list.
_CLOSING = r"[)\]}][)\]},; ]*+"
_OPENING = r"[(\[{,; ]*+"
_TOKEN = rf"(?!\z){_TEXT}[,; ]*+(?:{_CLOSING}|{_OPENING})"

_PERCENT_NUMBER = r"\d(?<!\w\d)\d*+(?:[.,]\d++)?+(?=\h?%)"
_AMOUNT = rf"\d(?<!\w\d)\d*+(?:[.,]\d++)?+\h?(?:%|{_UNIT})"
_ALLERGEN_MARK = r"_(?=[^_]*\pL)[^_]*+_"
_TRACE_NOTICE = (
    r"\A(?:may (?:also )?contain(?: traces of)?|contains traces of|traces of)\b"
)
_ANY_MARK = rf'[%_*"()\[\]{{}}\xa0\d]|{_TRACE_NOTICE}'

# An E number, or any letter and number after the word "additive".
_ADDITIVE_CODE = r"(?:(?<=\badditive )[a-z]|\be) ?-?\d{3,4}[a-z]?\b"

# Rules that normalize other separator and nesting styles to commas and brackets. Applied in order.
_REWRITES = {
    # Strip the label heading and the colon after a trace warning; neither is a separator.
    r"\Aingredients ?:|(?<=may contain|traces of) ?:": "",
    # Treat a full stop as a separator unless it ends an abbreviation.
    r"\.(?<!\b(?:approx|ca|e\.g|incl|max|min|no|st|vit)\.) (?=[\pL_])": "; ",
    # A class such as "emulsifier:" becomes the parent of the next ingredient and any additive codes after it.
    rf": ?(?=[\pL_])({_TEXT}(?:\([^()]*+\))?+(?:, ?{_ADDITIVE_CODE})*+)": " ($1)",
    # Insert a comma after an additive code if another code appears before the next separator.
    rf"({_ADDITIVE_CODE})(?: ?[&+/]| and\b)?+(?=[^,;()\[\]{{}}]*?{_ADDITIVE_CODE})": "$1,",
}


def ingredient_tree(products: DataFrame) -> DataFrame:
    """Parse each product's cleaned label into one row per ingredient.

    ``position`` is the ingredient's 1-based index in reading order, ``parent_position`` references its parent
    compound ingredient (null at the top level, where ``depth`` is 0), and ``sibling_rank`` is its order under
    that parent. ``percent`` is the percentage stated beside it or in brackets after it. Unclosed brackets
    extend to the end of the label, and unmatched closing brackets are ignored. ``is_trace`` flags
    ingredients that follow a warning such as "may contain".
    """
    token_window = Window.partitionBy("product_id").orderBy("piece_no")
    tokens = _with_nesting_levels(_pieces(products), token_window)
    is_named = F.col("ingredient").isNotNull()
    level = F.col("level")
    position = F.when(is_named, F.count("ingredient").over(token_window).cast("int"))

    # Replicate each token to the levels of the lists it opens, or that an unnamed next token may open.
    max_level = F.greatest(
        level,
        "next_level",
        F.when(~F.lead(is_named).over(token_window) & is_named, level + 1),
    )
    is_trace = F.max("warns").over(token_window)
    numbered = tokens.withColumns(
        {"position": position, "deepest": max_level, "is_trace": is_trace}
    )
    exploded = numbered.withColumn(
        "list_level", F.explode(F.sequence(level, "deepest"))
    )
    starts_list = F.col("list_level") > level
    level_window = Window.partitionBy("product_id", "list_level").orderBy("piece_no")
    parent = F.last(
        F.when(starts_list & is_named, F.struct("position", "ingredient")),
        ignorenulls=True,
    ).over(level_window)
    last_position = F.last(
        F.when(starts_list, 0).otherwise(F.col("position")), ignorenulls=True
    ).over(level_window)
    with_parents = exploded.withColumns(
        {"parent": parent, "nearest": last_position}
    ).filter(~starts_list)

    # A standalone percentage applies to the previous ingredient in its list, falling back to the list's parent.
    target_position = F.coalesce(F.nullifzero("nearest"), F.col("parent")["position"])
    target_window = Window.partitionBy("product_id", target_position).orderBy(
        "piece_no"
    )
    full_frame = target_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nodes = with_parents.withColumn(
        "percent", F.first("percent", ignorenulls=True).over(full_frame)
    ).filter(is_named)

    sibling_window = Window.partitionBy(
        "product_id", F.col("parent")["position"]
    ).orderBy("position")
    additive_code = F.regexp_substr("ingredient", F.lit(_ADDITIVE_CODE))
    return nodes.select(
        "product_id",
        "position",
        F.col("parent")["position"].alias("parent_position"),
        level.alias("depth"),
        F.row_number().over(sibling_window).alias("sibling_rank"),
        "ingredient",
        F.col("parent")["ingredient"].alias("parent_ingredient"),
        "percent",
        F.upper(F.translate(additive_code, " -", "")).alias("additive_code"),
        "is_allergen",
        "is_trace",
    )


def _pieces(products: DataFrame) -> DataFrame:
    """Tokenize each label, returning each token's parsed fields and count of brackets opened (+) or closed (-)."""
    label = F.col("ingredients_text")
    for pattern, replacement in _REWRITES.items():
        label = F.regexp_replace(label, pattern, replacement)
    label = F.btrim(label, F.lit(_SEPARATORS))
    exploded_tokens = F.posexplode(F.regexp_extract_all(label, F.lit(_TOKEN), 0)).alias(
        "piece_no", "piece"
    )
    token = F.col("piece")
    # Most tokens are plain names and can skip the regexes for percentages, markup and brackets.
    is_marked = F.col("is_marked")
    stripped_token = F.regexp_replace(
        F.regexp_replace(token, rf'{_AMOUNT}|{_TRACE_NOTICE}|[_*"]', ""), r"\h+", " "
    )
    name = F.btrim(
        F.when(is_marked, stripped_token).otherwise(token), F.lit(_SEPARATORS + ".:")
    )
    percent = F.when(
        is_marked,
        F.replace(
            F.regexp_substr(token, F.lit(_PERCENT_NUMBER)), F.lit(","), F.lit(".")
        ),
    )
    depth_delta = F.when(
        is_marked, _count_brackets(token, r"(\[{") - _count_brackets(token, r")\]}")
    ).otherwise(0)
    tokens = products.select(
        F.col("id").alias("product_id"), exploded_tokens
    ).withColumn("is_marked", token.rlike(_ANY_MARK))
    return tokens.select(
        "product_id",
        "piece_no",
        F.regexp_substr(name, F.lit(r"(?s)\A\PL*+\pL.*")).alias("ingredient"),
        (is_marked & token.rlike(_TRACE_NOTICE)).alias("warns"),
        percent.cast("double").alias("percent"),
        (is_marked & token.rlike(_ALLERGEN_MARK)).alias("is_allergen"),
        depth_delta.alias("step"),
    )


def _count_brackets(token: Column, bracket_chars: str) -> Column:
    return F.regexp_count(token, F.lit(f"[{bracket_chars}]"))


def _with_nesting_levels(tokens: DataFrame, token_window: WindowSpec) -> DataFrame:
    """Add the bracket nesting depth at each token (``level``) and after it (``next_level``)."""
    with_balance = tokens.withColumn("balance", F.sum("step").over(token_window))
    unmatched_close_count = -F.least(F.min("balance").over(token_window), F.lit(0))
    with_next_level = with_balance.withColumn(
        "next_level", (F.col("balance") + unmatched_close_count).cast("int")
    )
    return with_next_level.withColumn(
        "level", F.lag("next_level", default=0).over(token_window)
    ).drop("balance", "step")


def parse_ingredient_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged product labels into ingredient trees with percentages, additive codes and allergen flags."""
    return ingredient_tree(read_staged(spark, data_dir))
