"""JSON documents in texts made up for the tests."""

import datetime as dt
import json
import weakref

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from lakedesk.functions.json_documents import AT_ONCE, each_text, fields_of, indented, read_documents
from lakedesk.operators.preview import json_documents, json_fields

TWO = '{\n    "fruit": "Apple",\n    "size": [1, {}]\n}\n \n\n\n{\n  "quiz": {"a]}": {"options": ["x", "y"]}}\n}'
VALUES = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(),
                      lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(), inner, max_size=4), max_leaves=20)


def lake(spark, texts):
    rows = [(i, f"/Files/multiple_files/{i}.json", dt.datetime(2025, 1, 1), 1, "a", None if t is None else bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "landing_id long, path string, modified_at timestamp, size_bytes long, owner string, content binary")


def test_documents_of_every_layout(spark):
    texts = [TWO, '\ufeff{"a": NaN}\r\n[1]{"b": 2} junk {"c": 3}\n5\n"x"\n{"cut": \n {"d": 4}', "[" * 200_000 + "\n[]", "", None, '[{"k": 1, "k": "2"}]', '{"long": ' + "9" * 5000 + "}"]
    got = {}
    for row in json_documents(lake(spark, texts)).orderBy("path", "doc_no").collect():
        got.setdefault(int(row.path.split("/")[-1][0]), []).append((row.doc_no, row.document))
    assert [doc for _, doc in got[0]] == [json.dumps(json.loads(part), indent=2) for part in TWO.split("\n \n\n\n")]
    assert got[1] == [(1, '{\n  "a": NaN\n}'), (2, "[\n  1\n]"), (3, '{\n  "b": 2\n}'), (4, '{\n  "d": 4\n}')]
    assert got[2] == [(1, "[]")] and sorted(got) == [0, 1, 2, 5, 6]


def test_fields_count_values_and_files(spark):
    texts = ['{"a": {"b": [1, "x", null]}}', '[{"a": true}, {"a": {"b": 2.5}}, {"a": 1, "a": NaN}]\nnot json', "3"]
    rows = {(*row.field, row.type): (row.n_values, row.n_files) for row in json_fields(lake(spark, texts)).collect()}
    assert rows == {("object",): (4, 2), ("array",): (1, 1), ("a", "object"): (2, 2), ("a", "boolean"): (1, 1), ("a", "number"): (1, 1),
                    ("a", "b", "array"): (1, 1), ("a", "b", "number"): (2, 2), ("a", "b", "string"): (1, 1), ("a", "b", "null"): (1, 1)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(VALUES, max_size=3) | st.dictionaries(st.text(), VALUES, max_size=3), max_size=4), st.sampled_from([None, 1]), st.sampled_from(["", "\n", " \n\n"]))
def test_layout_does_not_change_documents(values, indent, between):
    text = between.join(json.dumps(value, indent=indent, ensure_ascii=False) for value in values)
    found = [document for document, _ in read_documents(text)]
    assert [json.loads(document) for document in found] == values
    assert [indented(document) for document in found] == [json.dumps(value, indent=2, ensure_ascii=False) for value in values]
    assert fields_of(values) == fields_of(document for _, document in read_documents(text))


def test_few_texts_are_python_objects_at_a_time():
    alive, most = weakref.WeakSet(), 0

    class Found(list):
        __hash__ = object.__hash__

    def one(text):
        nonlocal most
        alive.add(found := Found(text))
        most = max(most, len(alive))
        return found

    texts = pa.array([None, *map(str, range(1000))])
    assert each_text(one, pa.list_(pa.string()))(texts).to_pylist() == [None, *(list(str(i)) for i in range(1000))]
    assert most <= 2 * AT_ONCE
