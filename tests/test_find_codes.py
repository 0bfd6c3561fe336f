"""Finding codes by city, street text and house number, on rows made up for the test."""

from __future__ import annotations

from cepdim.plans.find_codes import find_codes

STREETS = [
    (1, "Rua", "São  João", "S João", "- até 99/100", "A"),
    (1, "RUA", "São João ", None, "- de 101/102 a 299/300 - lado ímpar", "B"),
    (1, "Rua", "São João", "S João", "- de 102 a 300 - lado par", "C"),
    (1, "Rua", "São João", "S João", "- de 301/302 ao fim", "D"),
    (1, "Praça", "Sé", "Sé", "- lado par", "E"),
    (1, "Praça", "Sé", "Sé", "Quadra 3", "F"),
    (1, "Praça", "Sé", "Sé", "- de 10 ao fim", "F"),
    (1, None, None, None, None, "G"),
    (2, "Rua", "São João", "S João", None, None),
    (None, "Rua", "São João", "S João", None, "H"),
]


def test_codes_fit_text_and_number(spark):
    columns = "loc_nu int, tlo_tx string, log_no string, log_no_abrev string, log_complemento string, cep string"
    streets = spark.createDataFrame(STREETS * 2, columns)
    asked = {
        (1, "rua sao joao", 100): (1, "A"),
        (1, "Rua\tS  João ", 101): (0, None),  # the second street has no short name
        (1, "Rua São João", 101): (1, "B"),
        (1, "Rua São João", 299): (1, "B"),
        (1, "Rua São João", 300): (1, "C"),
        (1, "Rua São João", 9000): (1, "D"),
        (1, "PRACA SE", 12): (2, None),
        (1, "Praça Sé", 13): (1, "F"),
        (1, None, 5): (1, "G"),
        (2, "Rua São João", 5): (0, None),
        (None, "Rua São João", 5): (0, None),
    }
    rows = [(i, *record) for i, record in enumerate(asked)]
    records = spark.createDataFrame(rows, "id int, loc_nu int, text string, number bigint")
    found = {r.id: (r.code_count, r.cep) for r in find_codes(records, streets).collect()}
    assert found == dict(enumerate(asked.values()))
    assert find_codes(records.limit(0), streets).count() == 0
    assert find_codes(records, streets.limit(0)).where("code_count = 0").count() == len(asked)
