"""Lines are told apart without splitting them into words."""

from panelkit.llm import line_templates


def test_marks_take_no_word_of_a_line_apart(spark):
    lines = ["one two three four", "one two three five", "one two three", "one two 7 four", "one two 8th four", ""]
    marks = spark.createDataFrame([("\n".join(lines),)], "text string").select(line_templates.line_marks("text").alias("m"))
    assert marks._jdf.queryExecution().analyzed().toString().count("split(") == 1
    leaves, bodies = zip(*((m.leaf, m.body) for m in marks.first().m))
    assert leaves[0] == leaves[1] and leaves[3] == leaves[4] and len(set(leaves)) == 4
    assert bodies[3] == bodies[4] and len(set(bodies)) == 5
