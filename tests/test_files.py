"""Yearly CSV files, the CSV export, catalogue answers and reservoir categories, on made-up input."""

import datetime as dt

import pytest

from wellspark.functions.text import header_key
from wellspark.operators import series
from wellspark.sources import catalog, csv_files, export


def test_header_keys():
    assert [header_key(x) for x in ("Petróleo (m3)", " PROD. PET. M3 ", "Año", "N° Pozo")] == [
        "petroleo_m3", "prod_pet_m3", "ano", "n_pozo"]
    with pytest.raises(ValueError, match="no letter"):
        header_key("---")


@pytest.mark.parametrize("separator", [",", ";", "\t"])
@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_yearly_file_layouts(spark, tmp_path, separator, encoding):
    rows = [["anio", "mes", "concesionario", "campo", "sigla", "prod_pet_m3", "prof_total"],
            ["2021", "1", "Compañía Ñandú", "El Ñire", f'"P{separator}1\nsegunda ""línea"""', "1.5", "100"],
            ["2021", "2", "ACME", "", "P2", "2", ""]]
    path = tmp_path / "produccion-pozos-2021-1.csv"
    path.write_bytes("\n".join(separator.join(r) for r in rows).encode(encoding))
    found = csv_files.read_yearly_file(spark, str(path)).orderBy("mes").collect()
    assert [(r.empresa, r.yacimiento, r.pozo, r.prod_pet, r.profundidad, r.tef) for r in found] == [
        ("Compañía Ñandú", "El Ñire", f'P{separator}1\nsegunda "línea"', "1.5", "100", None),
        ("ACME", None, "P2", "2", None, None)]


def test_exported_text_reads_back_equal(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "quoted"\nline, break'), (2, "plain")], "id int, text string")
    export.write_csv(rows, str(tmp_path / "out"))
    assert sorted(export.read_csv(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())


def test_catalogue_answers_do_not_affect_each_other(spark):
    entry = '{"id": "%s", "name": "Producción de pozos %s", "format": "CSV", "url": "http://x/%s"}'
    good = '{"success": true, "result": {"resources": [null, 3, %s]}}'
    answers = spark.createDataFrame([
        (1, good % ", ".join(entry % x for x in (("a", "2013 2016", "old"), ("b", "2016", "new"), ("c", "2012", "no")))),
        (2, "<html>error</html>"), (3, None), (4, '{"success": false}'), (5, '{"success": true, "result": {}}'),
        (6, (good % entry % ("d", "2017", "text")).replace("true", '"true"')),
        (7, (good % entry % ("e", "2018", "number")).replace("true", "1"))],
        "response_id long, body string")
    assert [tuple(r) for r in catalog.catalog_json_discover(answers).collect()] == [(1, 2016, "http://x/new")]
    assert sorted(r[0] for r in catalog.answers_without_address(answers).collect()) == [2, 3, 4, 5, 6, 7]


def test_any_number_of_reservoir_categories(spark):
    rows = [("W", f"R{i:04d}", None, dt.date(2020, 1, 1)) for i in range(1001)]
    wells = spark.createDataFrame(rows, "nombre_pozo string, tipo_reservorio string, profundidad double, fecha date")
    found = series.reservoir_one_hot(wells).collect()
    assert len(found) == 1001 and all(len(r.res) == 1001 and sum(r.res.values()) == r.res[r.tipo_reservorio] == 1
                                      for r in found)
