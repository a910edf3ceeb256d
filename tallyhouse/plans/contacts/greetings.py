"""Generate birthday messages for the friends on a member's page. Messages are never sent.

A *board* is one snapshot of that page. It holds an array of ``cards``, each with a friend's name,
and an array of ``targets``, the message boxes. The two can only be matched by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, transform

from tallyhouse.functions.nested import array_size_or_zero
from tallyhouse.functions.text import first_token, render_template
from tallyhouse.operators.lists import has_key_for_each_value, zip_and_explode
from tallyhouse.operators.partitioning import balanced_join
from tallyhouse.operators.shaping import evaluate_once

# Default message template.
GREETING_TEMPLATE = "Happy Birthday {first_name}!"


def validate_boards(boards: DataFrame) -> DataFrame:
    """Check that each board has a card for every message box."""
    card_count = array_size_or_zero("cards")
    target_count = array_size_or_zero("targets")
    return boards.select(
        "board_id",
        card_count.alias("card_count"),
        target_count.alias("target_count"),
        greatest(card_count - target_count, lit(0)).alias("surplus_cards"),
        (target_count == 0).alias("is_empty"),
        has_key_for_each_value("cards", "targets").alias("passed"),
    )


def pair_names_with_targets(boards: DataFrame) -> DataFrame:
    """Pair first names with message boxes on the boards that pass validation.

    A pair is ``superseded`` if a later pair on the same board has the same first name.
    """
    with_names = evaluate_once(boards, first_name=transform("cards", first_token))
    arrays = with_names.select(
        "board_id", "member_id", "first_name", col("targets").alias("target")
    )
    return zip_and_explode(arrays, "first_name", "target")


def filter_chosen_pairs(pairs: DataFrame, choices: DataFrame) -> DataFrame:
    """Keep the pairs whose first name exactly matches one the member has chosen to greet."""
    join_keys = ["member_id", "first_name"]
    return balanced_join(
        pairs, choices.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def message(template: str = GREETING_TEMPLATE) -> Column:
    """Build the ``message`` column by filling in the template's ``{first_name}`` placeholder."""
    return render_template(template, first_name=col("first_name")).alias("message")


def build_greetings(
    boards: DataFrame, choices: DataFrame, template: str = GREETING_TEMPLATE
) -> DataFrame:
    """Build one message per board and chosen first name, using that name's last message box."""
    chosen_pairs = filter_chosen_pairs(
        pair_names_with_targets(boards).filter(~col("superseded")), choices
    )
    return chosen_pairs.select(
        "board_id", "member_id", "first_name", "target", message(template)
    )
