"""Pseudonymize PII and secrets with surrogate values of the same kind, using only built-in Spark functions.

Surrogates are derived from a keyed hash of the entity, so they cannot be traced back without the key. They preserve
format, script and, for names, gender. All mentions of an entity map to the same surrogate across the corpus. A
surrogate that collides with another entity's surrogate or with a real value in the corpus is regenerated.
"""

import hashlib
import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.functions.projections import with_pushdown_barrier
from showtide.llm import person_names
from showtide.llm import pii_detection as detection
from showtide.llm.documents import DOC_KEY_COLUMNS, with_doc_keys, sanitize_text
from showtide.llm.expressions import given, word_array_literal
from showtide.llm.tables import skew_aware_join, store
from showtide.sources.scratch import release

_ENTITY_COLUMNS = ["kind", "value"]

# Each character is replaced by a character from the same class.
_CHAR_CLASSES = [
    "aeiou",
    "bcdf",
    "ghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
]
_CHAR_CLASSES += ["αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CHAR_CLASSES += [letters.upper() for letters in _CHAR_CLASSES] + [string.digits]
_HEX_CHAR_CLASSES = ["abcdef", "ABCDEF", string.digits]

# Replacement code points, by script, for letters outside those classes. Unlisted scripts fall back to Latin.
_SCRIPT_LETTERS = {
    "Greek": range(0x3B1, 0x3C2),
    "Cyrillic": range(0x430, 0x449),
    "Armenian": range(0x561, 0x587),
    "Hebrew": range(0x5D0, 0x5EB),
    "Arabic": range(0x627, 0x63B),
    "Devanagari": range(0x915, 0x929),
    "Thai": range(0xE01, 0xE2F),
    "Georgian": range(0x10D0, 0x10F1),
    "Hiragana": range(0x3042, 0x3094),
    "Katakana": range(0x30A2, 0x30F4),
    "Han": range(0x4E00, 0x9FA6, 200),
    "Hangul": range(0xAC00, 0xD7A4, 112),
}

_DRAWS_PER_RETRY = 8
_FORMAT_PRESERVING_PASSES = 3
_MAX_PASSES = 40


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII with surrogates and return `(doc_id, text, n_replaced, replacements)` for every row.

    `replacements` lists kinds and surrogates in order of appearance. The kinds are email, ip_address, ipv6_address,
    card, iban, national_id, phone, secret, given_name and surname. Text without PII is returned unchanged, and null
    text stays null. Rows with null or duplicate ids each get the result for their own text. When a format has too few
    unused values left, given names become synthetic, surnames gain syllables, and other values gain digits. The `key`
    is embedded in the query plan, so Spark's logs must be protected like the key itself.
    """
    candidate_docs = with_doc_keys(docs).filter(
        detection.may_contain_pii(F.col("text"))
    )
    docs_with_names = candidate_docs.select(
        *DOC_KEY_COLUMNS,
        "text",
        with_pushdown_barrier(names=detection.extract_name_parts(F.col("text"))),
    )
    matches = F.regexp_extract_all("text", detection.mention_pattern(F.col("names")), 0)
    mentions = docs_with_names.select(
        *DOC_KEY_COLUMNS, "names", F.posexplode(matches).alias("place", "mention")
    )
    mentions = mentions.select(
        "*", F.inline(F.array(detection.parse_entity(F.col("mention"), F.col("names"))))
    )
    mentions = store(
        mentions.withColumn("names", F.when(F.col("place") == 0, F.col("names")))
    )

    surrogates = assign_surrogates(mentions.filter(F.col("kind").isNotNull()), key)
    mapped_mentions = skew_aware_join(
        mentions, surrogates, _ENTITY_COLUMNS, spread=DOC_KEY_COLUMNS
    )
    edit_struct = F.struct(
        "place", "names", "kind", _match_mention_format().alias("surrogate")
    )
    edits = store(
        mapped_mentions.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(edit_struct)).alias("edits")
        )
    )
    release(mentions, surrogates)

    texts = with_doc_keys(docs).select(*DOC_KEY_COLUMNS, "doc_id", "row.text")
    segments = F.split(
        sanitize_text(), detection.mention_pattern(F.col("edits")[0]["names"])
    )
    replaced_text = F.array_join(
        F.zip_with(
            segments,
            "edits.surrogate",
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    pii_edits = F.filter("edits", lambda edit: edit["kind"].isNotNull())
    replacements = F.coalesce(
        F.transform(pii_edits, lambda edit: edit.dropFields("place", "names")),
        F.array(),
    )
    return texts.join(edits.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(replaced_text)
        .alias("text"),
        F.size(replacements).cast("long").alias("n_replaced"),
        replacements.alias("replacements"),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return `(kind, value, surrogate)` for each distinct entity.

    Within a kind, surrogates are unique and never equal a real value. In each pass, every pending entity proposes its
    first available candidate, and collisions are resolved in favor of the smallest value.
    """
    pending = distinct_entities = store(entities.select(*_ENTITY_COLUMNS).distinct())
    reserved = distinct_entities.withColumnRenamed("value", "surrogate")
    assigned_dfs = []
    pending_dfs = []
    for pass_index in range(_MAX_PASSES):
        draws = (
            range(pass_index * _DRAWS_PER_RETRY, (pass_index + 1) * _DRAWS_PER_RETRY)
            if pass_index
            else [0]
        )
        seeded = pending.withColumn("draw", F.explode(F.lit(list(draws))))
        seeded = seeded.select(
            "*",
            with_pushdown_barrier(
                seed=_hmac(key, F.concat_ws("\n", "kind", "draw", "value"))
            ),
        )
        surrogate = _generate_surrogate(
            max(pass_index + 1 - _FORMAT_PRESERVING_PASSES, 0)
        )
        if pass_index + 1 == _FORMAT_PRESERVING_PASSES:
            surrogate = F.coalesce(_fallback_given_name(key), surrogate)
        candidates = seeded.select(
            *_ENTITY_COLUMNS, "draw", with_pushdown_barrier(surrogate=surrogate)
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        proposals = available.groupBy(*_ENTITY_COLUMNS).agg(
            F.min_by("surrogate", "draw").alias("surrogate")
        )
        assigned_dfs.append(
            store(
                proposals.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending = store(pending.join(assigned_dfs[-1], _ENTITY_COLUMNS, "left_anti"))
        reserved = reserved.unionByName(assigned_dfs[-1].drop("value"))
        pending_dfs.append(pending)
        if pending.isEmpty():
            surrogates = store(reduce(DataFrame.unionByName, assigned_dfs))
            release(distinct_entities, *assigned_dfs, *pending_dfs)
            return surrogates
    raise RuntimeError(
        "The corpus holds nearly all values of some format, so no distinct surrogates are left"
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of `message`."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _seeded_int(limit: Column, position: Column | int) -> Column:
    """Return a pseudo-random integer in `[0, limit)` from the row's `seed` and a `position` in the surrogate."""
    return F.pmod(F.xxhash64("seed", F.lit(position)), limit).cast("int")


def _generate_surrogate(extra_length: int) -> Column:
    """Generate a canonical surrogate for the row's `value` from its `seed`, growing with `extra_length`."""
    kind, value = F.col("kind"), F.col("value")
    service_prefix = F.regexp_extract(value, f"^{detection.KEY_PREFIX_PATTERN}", 0)
    prefix_length = F.when(kind == "card", 1).when(kind.isin("iban", "ipv6_address"), 4)
    prefix = F.coalesce(F.left(value, prefix_length), service_prefix)
    suffix = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise(
        ""
    )
    body_length = (
        F.length(value)
        - F.length(prefix)
        - F.length(suffix)
        - (kind == "card").cast("int")
    )
    body = F.concat(
        F.substring(value, F.length(prefix) + 1, body_length), F.lit("0" * extra_length)
    )

    def finalize(candidate: Column) -> Column:
        check_digit = F.pmod(
            -detection.luhn_sum(F.concat(candidate, F.lit("0"))), F.lit(10)
        )
        country = F.substring(candidate, 1, 2)
        account = F.substr(candidate, F.lit(5))
        return (
            F.when(kind == "card", F.concat(candidate, check_digit.cast("string")))
            .when(
                kind == "iban",
                F.concat(
                    country, detection.iban_check_digits(country, account), account
                ),
            )
            .otherwise(F.concat(candidate, suffix))
        )

    return (
        F.when(kind.isin("given_name", "surname"), _generate_name(extra_length))
        .when(kind == "ip_address", _generate_ip_address(keep_widths=extra_length == 0))
        .otherwise(given(F.concat(prefix, given(body, _randomize_chars)), finalize))
    )


def _randomize_chars(text: Column) -> Column:
    def randomize_with_classes(char_classes: Column) -> Column:
        def replace_char(character: Column, position: Column) -> Column:
            char_class = F.get(
                F.filter(char_classes, lambda chars: chars.contains(character)), 0
            )
            alphabet = F.coalesce(
                char_class,
                F.when(character.rlike(r"\p{L}"), _matching_alphabet(character)),
                character,
            )
            return given(
                alphabet,
                lambda chars: F.substring(
                    chars, _seeded_int(F.length(chars), position) + 1, 1
                ),
            )

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")

    is_hex = text.rlike(r"^[\p{XDigit}:]+$")
    return given(
        F.when(is_hex, word_array_literal(_HEX_CHAR_CLASSES)).otherwise(
            word_array_literal(_CHAR_CLASSES)
        ),
        randomize_with_classes,
    )


def _matching_alphabet(letter: Column) -> Column:
    """Return an alphabet with the same script and case as `letter`."""
    alphabets = {
        rf"\p{{Is{script}}}": "".join(map(chr, code_points))
        for script, code_points in _SCRIPT_LETTERS.items()
    }
    branches = [
        F.when(letter.rlike(pattern), alphabet)
        for pattern, alphabet in alphabets.items()
    ]
    lowercase = F.coalesce(*branches, F.lit(string.ascii_lowercase))
    return given(
        lowercase,
        lambda letters: F.when(letter.rlike(r"\p{Lu}"), F.upper(letters)).otherwise(
            letters
        ),
    )


def _generate_ip_address(keep_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_int(F.lit(256), position)
        range_start, range_size = (
            F.element_at(F.lit(values), F.length(original))
            for values in ([0, 10, 100], [10, 90, 156])
        )
        return range_start + _seeded_int(range_size, position)

    return F.array_join(
        F.transform(F.split("value", r"\."), generate_octet).cast("array<string>"), "."
    )


def _seeded_choice(words: list[str], position: Column | int) -> Column:
    return F.get(word_array_literal(words), _seeded_int(F.lit(len(words)), position))


def _generate_name(extra_length: int) -> Column:
    """Generate a name with the same script, gender and hyphen count. Unsupported scripts get Latin surnames."""
    value = F.col("value")
    n_syllables = 2 * extra_length

    def synthesize_name(script: str, gender: str, part_index: Column) -> Column:
        syllable_pools = [person_names.SYLLABLES[script]] * n_syllables
        pools = [
            person_names.SURNAME_STEMS[script],
            *syllable_pools,
            person_names.SURNAME_ENDINGS[script, gender],
        ]
        return F.concat(
            *[
                _seeded_choice(pool, part_index * len(pools) + position)
                for position, pool in enumerate(pools)
            ]
        )

    def generate_surname(original: Column, part_index: Column) -> Column:
        branches = []
        for script, gender in person_names.SURNAME_ENDINGS:
            is_match = original.rlike(rf"^\p{{Is{script}}}")
            if gender != "any":
                is_match &= original.rlike(person_names.FEMININE_ENDING_PATTERN) == (
                    gender == "female"
                )
            branches.append(
                F.when(is_match, synthesize_name(script, gender, part_index))
            )
        return F.coalesce(*branches, synthesize_name("Latin", "any", part_index))

    given_name_pools = person_names.GIVEN_NAMES.values() if extra_length == 0 else ()
    given_names = [
        F.when(
            F.array_contains(word_array_literal(names), value), _seeded_choice(names, 0)
        )
        for names in given_name_pools
    ]
    return F.coalesce(
        *given_names,
        F.array_join(F.transform(F.split(value, "-"), generate_surname), "-"),
    )


def _fallback_given_name(key: bytes) -> Column:
    """Map each common given name to its own synthetic name, determined by `key`, so fallbacks never collide."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key, name.encode(), "sha256")

    common_names, fallback_names = [], []
    for kind, names in person_names.GIVEN_NAMES.items():
        common_names += names
        fallback_names += sorted(
            person_names.FALLBACK_GIVEN_NAMES[kind], key=hash_name
        )[: len(names)]
    fallback_map = F.map_from_arrays(
        word_array_literal(common_names), word_array_literal(fallback_names)
    )
    return F.when(
        F.col("kind") == "given_name", F.try_element_at(fallback_map, F.col("value"))
    )


def _match_mention_format() -> Column:
    """Apply the grouping, country code and case of `mention` to `surrogate`. Return `mention` if there is none."""
    mention = F.col("mention")
    value = F.col("value")
    surrogate = F.col("surrogate")

    def replace_char(character: Column, index: Column) -> Column:
        position = F.length(value) - F.length(
            detection.strip_separators(F.substr(mention, index + 2))
        )
        in_value = character.rlike("[0-9A-Z]") & (position > 0)
        return F.when(in_value, F.substring(surrogate, position, 1)).otherwise(
            character
        )

    extra_digits = F.substr(surrogate, F.length(value) + 1)
    formatted = F.concat(
        F.array_join(F.transform(F.split(mention, ""), replace_char), ""), extra_digits
    )
    return (
        F.when(surrogate.isNull(), mention)
        .when(detection.is_numeric_kind(F.col("kind")), formatted)
        .when(
            detection.is_case_insensitive(F.col("kind"))
            & (mention == F.upper(mention)),
            F.upper(surrogate),
        )
        .otherwise(surrogate)
    )
