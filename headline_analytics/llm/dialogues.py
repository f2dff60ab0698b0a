"""Dialogues of several speakers, rendered once from the view of each.

A dialogue teaches a model to answer as any of its participants: in each rendering one of them
is the assistant, whose words are trained on, and the others are named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, setting_role: str = "system") -> DataFrame:
    """Render every dialogue once per participant; one row per message of a rendering.

    `turns` has conv_id, turn, role (the speaker) and text. Every speaker of a dialogue is a
    participant, except `setting_role`, whose messages open or steer the dialogue and keep their
    role. Returned are conv_id, perspective (the participant who is the assistant), turn,
    speaker, chat_role (assistant, user or system), name (of users), rendered (the message in
    its chat template) and train_start and train_end: the part of `rendered` in code points
    whose tokens count in training, NULL where the message is masked.

    Messages in order of turn (then speaker and text) make up a rendering. They stay rows, so a
    dialogue of any length is never gathered in one place. A NULL speaker is the user "unknown"
    and has no perspective of their own; a NULL text is empty; repeated rows are rendered as
    often as they occur. A dialogue without participants has no renderings. Rows with a NULL
    conv_id belong to no dialogue and are left out. Other columns are ignored.
    """
    messages = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    participants = (messages.where(F.col("speaker").isNotNull() & (F.col("speaker") != setting_role))
                    .select("conv_id", F.col("speaker").alias("perspective")).distinct())
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    chat_role = F.when(own, "assistant").when(F.col("speaker") == setting_role, "system").otherwise("user")
    rendered = messages.join(participants, "conv_id").withColumn("chat_role", chat_role)
    rendered = rendered.withColumn("name", F.when(F.col("chat_role") == "user", F.coalesce("speaker", F.lit("unknown"))))
    head = F.concat(F.lit(HEADER), F.col("chat_role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("\n"))
    # The end mark is trained on as well: it teaches the assistant to stop.
    end = F.length(head) + F.length("text") + len(FOOTER.rstrip())
    return rendered.select(
        "conv_id", "perspective", "turn", "speaker", "chat_role", "name",
        F.concat(head, F.col("text"), F.lit(FOOTER)).alias("rendered"),
        F.when(own, F.length(head)).alias("train_start"), F.when(own, end).alias("train_end"))
