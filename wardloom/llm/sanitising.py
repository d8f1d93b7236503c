"""Redact personal data and the terms from which it could be inferred (based on Sánchez and Batet, 2016).

Every email address, IP address, card number, phone number and phrase listed in the policy is a protected
entity `c` with information content `-log p(c)`. A term `t` in the same document discloses
`log p(c | t) / p(c)` of it (pointwise mutual information), with all probabilities estimated from document
frequencies over the whole corpus. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from wardloom.llm.columns import TERM_PATTERN, bind, find_all, row_key, to_valid_utf8
from wardloom.llm.joins import join_lookup_table, salted_join, join_document_results
from wardloom.llm.personal_data import (
    PII_KINDS,
    entity_of,
    find_match_spans,
    find_pii_spans,
    make_phrase_kind,
    replace_spans,
)
from wardloom.session import materialize

REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that control when a term discloses an entity and how the term is masked.

    A term is unsafe if it discloses at least the fraction `max_disclosure` of an entity's information content.
    It co-occurs with an entity if both appear in the same document, at any distance. They must co-occur in at
    least `min_contexts` documents with distinct term sets, since otherwise any rare word would appear to disclose
    an entity mentioned only once or only in duplicate texts. A term's generalisation is its first `stem_chars`
    characters followed by `*`. `protected_phrases` lists additional entities, such as personal names or diagnoses.
    """

    max_disclosure: float = 0.8
    min_contexts: int = 3
    stem_chars: int = 3
    protected_phrases: tuple[str, ...] = ()

    def entities(self, text: Column) -> Column:
        """Return the spans of all protected entities."""
        phrase_kinds = (
            [make_phrase_kind("protected", self.protected_phrases)]
            if self.protected_phrases
            else []
        )
        return find_pii_spans(text, [*PII_KINDS, *phrase_kinds])

    def generalise(self, term: Column) -> Column:
        """Return the term's prefix followed by a `*` wildcard."""
        return concat(substring(term, 1, self.stem_chars), lit("*"))

    def forms(self, terms: Column) -> Column:
        """Return the distinct terms and their distinct generalisations."""
        return bind(
            array_distinct(terms),
            lambda unique: concat(
                unique,
                array_distinct(transform(unique, lambda term: self.generalise(term))),
            ),
        )


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `spans` (`kind`, `start`, `end`, `replacement`) and the `sanitised` text to every row.

    Entity spans come first and are replaced with their kind, e.g. `[EMAIL]`. Spans of kind `term` follow.
    An unsafe term is replaced throughout each document that contains the entity it discloses: with its
    generalisation if that is safe, otherwise with `REMOVED`. Texts without entities are left unchanged.

    Null text is treated as empty. Null and duplicate IDs are allowed, and duplicate rows are each counted and get
    the same result. Existing `spans` and `sanitised` columns are overwritten. Empty input produces empty output.
    """
    key = row_key(id_column, text_column)
    text = to_valid_utf8(text_column)
    texts = documents.select(key.alias("key"), text.alias("text"))
    entity_docs = materialize(_find_documents_with_entities(texts, policy))
    mentions = materialize(_find_recurring_mentions(entity_docs, texts.count(), policy))
    candidates = materialize(
        _find_candidate_forms(texts, entity_docs, mentions, policy)
    )
    replacements = materialize(
        _build_replacement_maps(
            entity_docs, _filter_unsafe_forms(candidates, policy), policy
        )
    )
    annotated = join_document_results(
        documents,
        key,
        replacements,
        lambda term_map: {"spans": _all_spans(text, term_map, policy)},
    )
    return annotated.withColumn("sanitised", replace_spans(text, col("spans")))


def _find_documents_with_entities(
    texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per document containing `entities`, with `key`, a `row` ID, `terms` and their hash, `context`.

    `covered` lists the terms that occur only inside entities and are redacted along with them.
    """

    def extract_terms(text: Column) -> Column:
        return array_distinct(find_all(lower(text), TERM_PATTERN))

    def build_record(spans: Column) -> Column:
        redacted = replace_spans(
            col("text"),
            transform(spans, lambda span: span.withField("replacement", lit(" "))),
        )
        record = struct(
            array_distinct(transform(spans, entity_of)).alias("entities"),
            sort_array(extract_terms(col("text"))).alias("terms"),
            array_except(
                extract_terms(array_join(spans["value"], " ")), extract_terms(redacted)
            ).alias("covered"),
        )
        return when(size(spans) > 0, array(record))

    numbered = texts.withColumn("row", monotonically_increasing_id())
    entity_docs = numbered.select(
        "key", "row", inline(bind(policy.entities(col("text")), build_record))
    )
    return entity_docs.withColumn("context", xxhash64("terms"))


def _find_recurring_mentions(
    entity_docs: DataFrame, n_texts: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return (`row`, `entity`) mentions, with `n_entity` and `information`, for entities that meet `min_contexts`.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are deduplicated
    to one representative. A repeated list of addresses therefore costs no more than a single address.
    """
    mentions = entity_docs.select("row", "context", explode("entities").alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("n_entity"),
        bit_xor(xxhash64("row")).alias("rows_hash"),
        _has_min_contexts(policy),
    )
    entities = (
        entity_stats.where("recurs")
        .groupBy("n_entity", "rows_hash")
        .agg(F.min("entity").alias("entity"))
    )
    entities = entities.select(
        "entity", "n_entity", log(n_texts / col("n_entity")).alias("information")
    )
    return salted_join(mentions, entities, ["entity"], spread_by="row")


def _find_candidate_forms(
    texts: DataFrame,
    entity_docs: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Pair each mention with every `form` in its document that is rare enough to be unsafe, and its count `n_form`.

    Since `n_both <= n_entity`, an unsafe form has `n_form <= n_entity * (N / n_entity) ** (1 - max_disclosure)`
    in a corpus of `N` documents. Pruning more frequent forms does not affect the result.
    """
    max_frequency = ceil(
        col("n_entity") * exp((1 - policy.max_disclosure) * col("information"))
    )
    candidate_docs = materialize(
        entity_docs.join(
            mentions.groupBy("row").agg(F.max(max_frequency).alias("limit")), "row"
        )
    )
    doc_forms = candidate_docs.select(
        "row", "limit", explode(policy.forms(col("terms"))).alias("form")
    )

    corpus_forms = texts.select(
        explode(policy.forms(find_all(lower("text"), TERM_PATTERN))).alias("form")
    )
    frequencies = corpus_forms.groupBy("form").agg(count("*").alias("n_form"))
    frequencies = materialize(frequencies.where(col("n_form") >= policy.min_contexts))
    rare_forms = join_lookup_table(
        doc_forms, frequencies, ["form"], spread_by="row"
    ).where(col("n_form") <= col("limit"))
    forms_by_doc = rare_forms.groupBy("row").agg(
        collect_list(struct("form", "n_form")).alias("rare")
    )
    candidate_forms = F.filter("rare", lambda form: form["n_form"] <= max_frequency)
    return mentions.join(forms_by_doc, "row").select(
        *mentions.columns, inline(candidate_forms)
    )


def _filter_unsafe_forms(candidates: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the candidates whose term or generalisation reaches the disclosure threshold for their entity."""
    pairs = candidates.groupBy("entity", "information", "form", "n_form")
    pairs = pairs.agg(count("*").alias("n_both"), _has_min_contexts(policy)).where(
        "recurs"
    )
    pmi = col("information") + log(col("n_both") / col("n_form"))
    unsafe = pairs.where(
        (pmi > 0) & (pmi >= policy.max_disclosure * col("information"))
    )
    return salted_join(
        candidates,
        unsafe.select("entity", "form"),
        ["entity", "form"],
        spread_by="row",
        how="left_semi",
    )


def _has_min_contexts(policy: DisclosurePolicy) -> Column:
    return (count_distinct("context") >= policy.min_contexts).alias("recurs")


def _build_replacement_maps(
    entity_docs: DataFrame, unsafe_forms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Build a term-to-replacement map for each document that contains unsafe terms."""
    forms_by_row = unsafe_forms.groupBy("row").agg(collect_set("form").alias("forms"))
    forms_by_doc = (
        entity_docs.select("key", "row", "covered")
        .dropDuplicates(["key"])
        .join(forms_by_row, "row")
    )

    def to_map_entry(term: Column) -> Column:
        generalised = policy.generalise(term)
        must_remove = array_contains("forms", generalised) | (
            length(term) <= policy.stem_chars
        )
        return struct(term, when(must_remove, REMOVED).otherwise(generalised))

    terms = array_except(F.filter("forms", lambda form: ~form.endswith("*")), "covered")
    unsafe_docs = forms_by_doc.where(size(terms) > 0)
    return unsafe_docs.select(
        "key", map_from_entries(transform(terms, to_map_entry)).alias("replacements")
    )


def _all_spans(text: Column, replacements: Column, policy: DisclosurePolicy) -> Column:
    def with_replacement(span: Column, replacement: Column) -> Column:
        return span.withField("replacement", replacement).dropFields("value")

    def mask_entity(span: Column) -> Column:
        return with_replacement(span, concat(lit("["), upper(span["kind"]), lit("]")))

    def mask_term(span: Column) -> Column:
        return with_replacement(
            span, try_element_at(replacements, lower(span["value"]))
        )

    term_spans = F.filter(
        transform(find_match_spans(text, TERM_PATTERN, "term"), mask_term),
        lambda span: span["replacement"].isNotNull(),
    )
    entity_spans = transform(policy.entities(text), mask_entity)
    return concat(
        entity_spans, when(replacements.isNotNull(), term_spans).otherwise(array())
    )
