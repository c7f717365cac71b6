import pytest

from areastats.sources.extracts import load_extract
from areastats.sources.tables import SCHEMAS

HEADER = "crid,incident_date,is_officer_complaint,beat_id,location,add1,add2,city,summary,updated_at\n"
TIME = "2001-02-03 04:05:06.789012"


@pytest.fixture
def load(spark, tmp_path):
    def load(text):
        (tmp_path / "part-1.csv").write_bytes((HEADER + text).encode())
        (tmp_path / "part-2.csv").write_bytes(HEADER.encode())
        return [sorted(map(tuple, part.collect()), key=str) for part in load_extract(spark, str(tmp_path), SCHEMAS["allegation"])]
    return load


def test_texts_survive_as_they_are(load):
    # Made-up texts with everything that CSV treats specially.
    texts = ['a,b', 'say ""hi""', 'back\\slash\\', 'two\nlines\r\nand\rmore', '  blanks  ', 'null', '', 'ünï \U0001f600', '""', "'", '#x', '\t']
    sound, broken = load("".join(f'"{k}",{TIME},true,7,"{text}",,"","{text}",,{TIME}\n' for k, text in enumerate(texts)))
    assert broken == []
    for row in sound:
        text = texts[int(row[0])].replace('""', '"')
        assert row[4:9] == (text, None, "", text, None)
        assert row[2:4] == (True, 7) and row[9].microsecond == 789012


def test_broken_lines_are_kept_with_a_reason(load):
    good = f'"{{}}",,,,,,,,"x",{TIME}\n'
    lines = [good.format(1), '"cut",,true\n', good.format(2), '"2 lines\n""cut""",\n', good.format(3), f'"time",,,,,,,,"a, b",unknown\n',
             f'"number",,,seven,,,,,,{TIME}\n', f'"long",,,,,,,,"x",{TIME},more\n', good.format(4)]
    sound, broken = load("".join(lines))
    assert [row[0] for row in sound] == ["1", "2", "3", "4"]
    count, value = "wrong number of fields", "unreadable value"
    assert dict(broken) == {'"cut",,true': count, '"2 lines\n""cut""",': count, lines[5].strip(): value,
                            lines[6].strip(): value, lines[7].strip(): count}
