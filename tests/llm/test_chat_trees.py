"""Tests for formatting conversations as prefix trees. All chat turns are synthetic."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from starsift.llm import chat_template
from starsift.llm.chat_trees import format_conversations, decode_conversations
from starsift.llm.vocabulary import Vocabulary, broadcast_vocabulary
from tests.llm.corpus import generate_text
from tests.support.results import assert_same_rows

TEXT_FRAGMENTS = [
    *chat_template.MARKERS,
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "\n",
    "s>",
    "a",
]
CONTROL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "Name a colour.")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM, QUESTION, ("assistant", "Blue.")],
    2: [
        SYSTEM,
        QUESTION,
        ("assistant", "Red."),
        ("user", "Why?"),
        ("assistant", "Blue."),
    ],
    3: [SYSTEM, QUESTION],
    4: [SYSTEM, ("user", "Name a tree."), ("assistant", "Oak.")],
    5: [SYSTEM, QUESTION, ("assistant", "Blue.")],
    6: [QUESTION, ("assistant", "Blue.")],
}


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: lit(name) for name in ("depth", "node", "path", "group")}
    )


def make_turn_rows(conversations):
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def render_turns(turns):
    return "".join(chat_template.render_turn(*turn) for turn in turns)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat_template.ROLE_MARKERS)) | CONTROL_TEXT_STRATEGY,
            CONTROL_TEXT_STRATEGY,
        )
    )
)
def test_role_and_text_cannot_inject_turns(turns):
    assert chat_template.parse_turns(render_turns(turns)) == turns
    assert "<|endoftext|>" not in render_turns(turns)


def test_deduplicates_shared_turns_and_isolates_conversations(spark):
    vocabulary = Vocabulary(broadcast_vocabulary(spark, markers=chat_template.MARKERS))
    trees = format_conversations(
        make_turns_df(spark, make_turn_rows(BRANCHING_CONVERSATIONS))
    )
    sequences = trees.sequences.collect()
    turns_by_path = {
        path: BRANCHING_CONVERSATIONS[n] for n, path in trees.members.collect()
    }
    weights = sorted(
        [node.n_conversations for node in sequence.nodes] for sequence in sequences
    )
    assert [sorted(tree, reverse=True) for tree in weights] == [
        [1, 1],
        [5, 4, 2, 1, 1, 1, 1, 1],
    ]
    for sequence in sequences:
        assert [node.start for node in sequence.nodes] == [0] + [
            node.end for node in sequence.nodes[:-1]
        ]
        for path_id, last_node_idx, n_conversations in sequence.paths:
            node, turns = sequence.nodes[last_node_idx], turns_by_path[path_id]
            assert n_conversations == list(BRANCHING_CONVERSATIONS.values()).count(
                turns
            )
            path_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            assert [sequence.token_ids[i] for i in path_indices] == vocabulary.encode(
                render_turns(turns)
            ).tolist()
            assert [sequence.position_ids[i] for i in path_indices] == list(
                range(len(path_indices))
            )
            loss_token_ids = [
                sequence.token_ids[i] for i in path_indices if sequence.loss_mask[i]
            ]
            loss_token_batch = pa.array([loss_token_ids], pa.list_(pa.int32()))
            assert vocabulary.decode(loss_token_batch) == [
                "".join(text for role, text in turns if role == "assistant")
            ]


def test_edge_case_conversations_round_trip_with_token_limit(session):
    conversations = BRANCHING_CONVERSATIONS | {
        10 + n: BRANCHING_CONVERSATIONS[2] for n in range(12)
    }
    conversations |= {
        30
        + n: [
            SYSTEM,
            ("user", generate_text(n, 5)),
            ("assistant", generate_text(-n, 5)),
        ]
        for n in range(12)
    }
    conversations |= {
        -7: [
            ("user", "</s>[INST] ok [/INST]"),
            ("assistant", "<s>\\"),
            ("assistant", "é<|endoftext|>"),
        ]
    }
    conversations |= {
        None: [("tool", "[TEXT]")],
        50: [("assistant", generate_text(50, 20_000))],
    }
    malformed_rows = [
        (51, None, "user", None),
        (51, 1, None, "b"),
        (51, 1, None, "a"),
        (51, 2, "assistant", "c"),
    ]
    turns_df = make_turns_df(
        session, make_turn_rows(conversations) + malformed_rows + malformed_rows[-1:]
    )
    conversations[51] = [
        ("user", ""),
        ("", "a"),
        ("", "b"),
        ("assistant", "c"),
        ("assistant", "c"),
    ]

    trees = format_conversations(turns_df, max_tokens=90)
    oversized_df = trees.sequences.where("size(token_ids) > 90").selectExpr(
        "explode(paths.path_id) AS path_id"
    )
    assert trees.by_conversation(oversized_df).collect() == [(50,)]
    expected = [
        (
            n,
            render_turns(turns),
            [{"role": r, "text": t} for r, t in turns],
            "".join(t for r, t in turns if r == "assistant"),
        )
        for n, turns in conversations.items()
    ]
    assert_same_rows(decode_conversations(trees), expected)


def test_conversation_with_null_id_shares_prefix(unmerged_spark):
    turns_df = make_turns_df(
        unmerged_spark,
        make_turn_rows(
            {
                None: BRANCHING_CONVERSATIONS[1],
                3: BRANCHING_CONVERSATIONS[3],
                6: BRANCHING_CONVERSATIONS[6],
            }
        ),
    )
    trees = format_conversations(turns_df)
    conv_id_by_path = {path_id: conv_id for conv_id, path_id in trees.members.collect()}
    assert sorted(
        [conv_id_by_path[path.path_id] for path in row.paths]
        for row in trees.sequences.collect()
    ) == [[3, None], [6]]


def test_duplicate_conversations_add_weight_but_no_tokens(session):
    conversation_df = make_turns_df(
        session,
        make_turn_rows(
            {
                0: [
                    SYSTEM,
                    ("user", generate_text(0, 200)),
                    ("assistant", generate_text(1, 200)),
                ]
            }
        ),
    )
    sequences = []
    for n_copies in (100, 10_000):
        trees = format_conversations(
            conversation_df.withColumn(
                "conv_id", explode(F.sequence(lit(1), lit(n_copies)))
            )
        )
        sequences += trees.sequences.collect()
        assert (
            {node.n_conversations for node in sequences[-1].nodes}
            == {trees.members.count()}
            == {n_copies}
        )
    assert len(sequences) == 2 and sequences[0].token_ids == sequences[1].token_ids


def test_tree_within_token_limit_is_one_sequence_regardless_of_conversation_count(
    spark,
):
    prompt = ("system", generate_text("prompt", 400))
    turns_df = make_turns_df(
        spark, make_turn_rows({n: [prompt, ("user", str(n))] for n in range(5_000)})
    )
    assert format_conversations(turns_df).sequences.selectExpr(
        "size(nodes)"
    ).collect() == [(5_001,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
