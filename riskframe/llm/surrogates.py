"""Replace PII with realistic surrogates, using only DataFrame functions.

Email, street and network addresses, phone, card, account and national id numbers and personal names each get a
surrogate of the same kind and format; names also keep their script and gender. Across the whole corpus:

- all mentions of an entity get the same surrogate, regardless of spelling;
- different entities get different surrogates;
- no surrogate equals a real entity.

Surrogates are deterministic for a given key and corpus. The job's query plans and its staged tables in the shared
directory expose the key or the original values, so protect both like the corpus itself.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    min_by,
    mode,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskframe.functions.columns import with_columns_evaluated_once
from riskframe.llm.documents import row_key, text_or_empty, temp_column_name
from riskframe.llm.pii_candidates import (
    generate_surrogate_candidate,
    match_mention_format,
)
from riskframe.llm.pii_entities import (
    parse_entity,
    may_contain_mentions,
    build_mention_pattern,
    extract_names,
    extract_titled_given_names,
)
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.workspace import stage_as_parquet

# Number of candidates generated per retry pass for an entity whose first candidate was rejected.
RETRIES_PER_PASS = 16


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``, the ``(kind, text)`` of each replacement in text order.

    All rows are returned. Null, empty and PII-free texts are unchanged and get an empty list. Ids may be null or
    duplicated, long texts are scanned in full, and empty input gives empty output. Mentions are counted before the
    shuffle and hot keys are salted. Texts are shuffled once, in the final join, or not at all if the mentions are
    small enough for Spark to broadcast.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    text = text_or_empty()
    mentions = stage_as_parquet(_extract_mentions(documents), "mentions")
    entities = stage_as_parquet(_resolve_entities(mentions), "entities")
    surrogates = assign_surrogates(entities.select("entity", "gender"), key).join(
        entities, "entity"
    )
    matched = lookup(
        mentions, surrogates, "found", hot=find_hot_keys(entities, "found")
    )

    kind = col("entity.kind")
    mention = col("mention")
    replacement = when(kind.isNull(), mention).otherwise(
        match_mention_format(mention, kind, col("surrogate"))
    )
    join_key_col = temp_column_name()
    edits_col = temp_column_name()
    names_col = temp_column_name()
    edits_by_document = matched.groupBy(col("document").alias(join_key_col)).agg(
        sort_array(
            collect_set(struct("place", kind.alias("kind"), replacement.alias("text")))
        ).alias(edits_col),
        F.max("names").alias(names_col),
    )

    segments = split(text, build_mention_pattern(col(names_col)))
    rewritten = array_join(
        zip_with(
            segments,
            col(edits_col)["text"],
            lambda segment, new_text: concat_ws("", segment, new_text),
        ),
        "",
    )
    applied_edits = F.filter(
        coalesce(edits_col, array()), lambda edit: edit["kind"].isNotNull()
    )
    output_columns = {
        "text": when(col(edits_col).isNull(), col("text")).otherwise(rewritten),
        "surrogates": transform(applied_edits, lambda edit: edit.dropFields("place")),
    }
    joined = documents.join(
        edits_by_document, row_key(text) == col(join_key_col), "left"
    )
    return joined.withColumns(output_columns).drop(join_key_col, edits_col, names_col)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``(entity, surrogate)`` for each distinct ``entity`` and its ``gender``, without collisions within a kind.

    Each pass generates candidates for the unassigned entities. Candidates that equal a real value or an assigned
    surrogate are rejected. Collisions are resolved by lowest attempt number, then by lowest entity. The format is
    preserved for two passes and relaxed further in each later one, so the loop terminates even when a format has
    fewer values than the corpus needs.
    """
    reserved = entities.select(col("entity").alias("wanted"))
    pending = entities
    assignments = []
    for pass_no in count():
        attempts = sequence(
            lit(max((pass_no - 1) * RETRIES_PER_PASS + 1, 0)),
            lit(pass_no * RETRIES_PER_PASS),
        )
        value = generate_surrogate_candidate(
            col("entity"),
            col("gender"),
            key,
            col("attempt"),
            slack=lit(max(pass_no - 1, 0)),
        )
        candidate = struct("entity.kind", value.alias("value"))
        candidates = with_columns_evaluated_once(
            pending.withColumn("attempt", explode(attempts)), wanted=candidate
        )
        unique_candidates = candidates.groupBy("wanted").agg(
            F.min(struct("attempt", "entity")).alias("claim")
        )
        assigned = stage_as_parquet(
            unique_candidates.join(reserved, "wanted", "anti")
            .groupBy("claim.entity")
            .agg(min_by("wanted", "claim.attempt").alias("wanted")),
            "surrogates",
        )
        assignments.append(
            assigned.select("entity", col("wanted.value").alias("surrogate"))
        )
        reserved = reserved.union(assigned.select("wanted"))
        pending = stage_as_parquet(
            pending.join(assigned, "entity", "anti"), "waiting-entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention, with its index in the document (``place``) and its parsed entity (``found``).

    The first mention in each document also carries the document's ``names`` and its ``titled`` given names.
    """
    text, names = col("text"), col("names")
    texts = with_columns_evaluated_once(
        documents.select("doc_id", "text"), text=text_or_empty()
    )
    candidate_docs = with_columns_evaluated_once(
        texts, document=row_key(text), names=extract_names(text)
    ).filter(may_contain_mentions(text, names))
    matched_docs = with_columns_evaluated_once(
        candidate_docs,
        text=regexp_extract_all(text, build_mention_pattern(names), 0),
        titled=when(size(names) > 0, extract_titled_given_names(text)),
    ).filter(size(text) > 0)
    mention_structs = arrays_zip(
        text.alias("mention"),
        *(array(name).alias(name) for name in ("names", "titled"))
    )
    mentions = matched_docs.select(
        "document", posexplode(mention_structs).alias("place", "own")
    )
    return mentions.select(
        "document", "place", "own.*", parse_entity(col("own.mention")).alias("found")
    )


def _resolve_entities(mentions: DataFrame) -> DataFrame:
    """Return each parsed entity (``found``) with its mention ``count`` and its corpus-wide resolved ``entity``.

    Unlisted names are parsed as family names. If titles indicate a given name, it is reclassified across the corpus
    and its ``gender`` is set by majority vote over documents. Ties resolve to female.
    """
    gender_votes = (
        mentions.select(inline("titled"))
        .groupBy("value")
        .agg(mode("gender", True).alias("gender"))
    )
    genders = gender_votes.select(
        struct(lit("family_name").alias("kind"), "value").alias("found"), "gender"
    )
    counts = mentions.filter(col("found").isNotNull()).groupBy("found").count()
    kind = when(col("gender").isNotNull(), "given_name").otherwise(col("found.kind"))
    return counts.join(genders, "found", "left").withColumn(
        "entity", col("found").withField("kind", kind)
    )
