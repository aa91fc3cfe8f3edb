"""Rotating a dialogue's perspective: every speaker in turn becomes the assistant.

A dialogue of k speakers gives k training dialogues.  They come out as one row per
message and perspective, in the dialogue's order, so a dialogue of any length is
spread over the cluster; joining ``rendered`` by ``position`` gives its full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def escaped(text: Column) -> Column:
    """Text that cannot be taken for a marker: every ``<|`` gets a second bar."""
    return F.regexp_replace(text, r"<\|", "<||")


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", position: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """Every message as seen by each speaker of its conversation.

    Columns: conversation id, ``assistant`` (the speaker who is trained), ``position``,
    ``role``, ``name`` (of a user, else null), ``rendered`` and ``trained`` (whether the
    loss counts the message).  The assistant's own messages are trained; all others
    are users under their names; system messages stay as they are in every rotation.

    A null speaker is one speaker, named ``unknown``; a null conversation id is one
    conversation; a null text is an empty message.  Repeated rows stay repeated.  A
    conversation of system messages alone has nobody to train and gives no rows.
    """
    said = messages.select(F.col(conversation).alias("conversation"), F.col(position).alias("position"),
                           F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
                           F.coalesce(F.col(text), F.lit("")).alias("text"))
    seats = said.where(F.col("speaker") != SYSTEM).select(
        F.col("conversation").alias("seat_of"), F.col("speaker").alias("assistant")).distinct()
    seen = said.join(seats, F.col("conversation").eqNullSafe(F.col("seat_of")))
    trained = F.col("speaker") == F.col("assistant")
    role = F.when(trained, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    header = F.concat(role, F.coalesce(F.concat(F.lit(" name="), escaped(F.regexp_replace(name, r"\s+", "_"))), F.lit("")))
    return seen.select(F.col("conversation").alias(conversation), "assistant", "position", role.alias("role"), name.alias("name"),
                       F.concat(F.lit(OPEN), header, F.lit("\n"), escaped(F.col("text")), F.lit(CLOSE)).alias("rendered"),
                       trained.alias("trained"))
