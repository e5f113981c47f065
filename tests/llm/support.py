"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "version",
    "row",
    "size",
    "key",
    "kept",
    "rank",
    "weight",
    "fingerprint",
    "removed",
    "score",
    "n",
    "x",
)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\x0b\x0c", "en", None),
    (None, "no id at all here", None, "a"),
    (None, None, None, None),
    (9004, "twice the very same row", "en", "a"),
    (9004, "twice the very same row", "en", "a"),
    (9004, "the same id, Other Text", "en", "b"),
    (9005, "Ünï cödé 漢字 😀 a\x00b 12 #$%", "de", "b"),
    (-7, "one", "en", "a"),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ne",
        "pu",
        "ra",
        "so",
        "ti",
        "ve",
        "zu",
        "bor",
        "den",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def corpus(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples, plus columns with colliding names."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS)
    )


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    component = {}
    for node in sorted(nodes):
        frontier = [] if node in component else [node]
        component.setdefault(node, node)
        while frontier:
            current = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component and has_edge(current, other)
            ]
            component.update(dict.fromkeys(neighbours, node))
            frontier.extend(neighbours)
    return component


def reference_trie(conversations):
    """Compute the expected trie report rows from each conversation's list of (role, text) turns."""
    members = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = Counter()
    for node, conv_ids in sorted(members.items(), key=lambda entry: -len(entry[0])):
        n_leaves = leaf_counts[node] or 1
        n_saved_bytes = saved_bytes[node] + (len(conv_ids) - 1) * len(
            node[-1][1].encode() if node else b""
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        node_key = (conv_ids[0], len(node), members[node[:-1]][0] if node else None)
        rows[
            *node_key,
            len(conv_ids),
            child_counts[node],
            n_leaves,
            n_saved_bytes,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
        for totals, amount in (
            (child_counts, 1),
            (leaf_counts, n_leaves),
            (saved_bytes, n_saved_bytes),
        ):
            totals[node[:-1]] += amount
    return rows


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([left, right]))
    return (
        left != right
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(left) == len(right)) :]
    )


def reference_spelling_groups(counts, min_length=7, dominance=10):
    """Compute the expected spelling group rows, finding candidates by symmetric deletion of at most one character."""
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    deletion_variants = {
        word: {word[:pos] + word[pos + 1 :] for pos in range(len(word) + 1)}
        for word in counts
    }
    words_by_variant = defaultdict(set)
    for word, variants in deletion_variants.items():
        for variant in variants:
            words_by_variant[variant].add(word)
    corrections, n_neighbours = {}, {}
    for word, variants in deletion_variants.items():
        neighbours = {
            other
            for variant in variants
            for other in words_by_variant[variant]
            if is_one_edit_apart(word, other)
        }
        dominant = (
            other for other in neighbours if counts[other] >= dominance * counts[word]
        )
        corrections[word], n_neighbours[word] = min(
            dominant, key=lambda other: (-counts[other], other), default=None
        ), len(neighbours)

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    rows = (
        (
            word,
            correction,
            find_root(word),
            counts[word],
            n_neighbours[word],
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )
    return sorted(rows)
