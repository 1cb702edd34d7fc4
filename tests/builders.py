"""Builders for small synthetic test inputs: upload directories, workbooks and DataFrames."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADER = "building,device,timestamp,pointName,value"
SAMPLES_SCHEMA = "building string, device string, point_name string, reading double, utc_time timestamp_ntz"
MONDAY = datetime(2024, 6, 3, 7)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def build_quarter_hourly_rows(
    device: str, point: str, values: Iterable[float | None], start=MONDAY
) -> list[tuple]:
    """Build ``SAMPLES_SCHEMA`` rows for building B; a None value skips its 15-minute interval."""
    return [
        ("B", device, point, float(value), start + timedelta(minutes=15 * index))
        for index, value in enumerate(values)
        if value is not None
    ]


def build_csv(*lines: str, header: str = HEADER) -> bytes:
    return "".join(f"{line}\n" for line in (header, *lines)).encode()


def write_files(output_dir: Path, files: Mapping[str, bytes]) -> Path:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return output_dir


def build_text_cells(*texts: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)


def build_workbook(
    rows_xml: str,
    shared_strings_xml: str = "",
    from_1904: bool = False,
    header: str = HEADER,
) -> bytes:
    """Build a workbook whose first sheet is sheet2.xml. Styles 1 and 2 are dates; 3 is numeric."""

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="urn:package">{relationships}</Relationships>'

    def build_sheet_xml(content: str) -> str:
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{content}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_relationships_xml(
            main=("officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            other=("worksheet", "worksheets/sheet1.xml"),
            first=("worksheet", "worksheets/sheet2.xml"),
            looks=("styles", "/xl/styles.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet r:id="first"/><sheet r:id="other"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            f"<row>{build_text_cells('ignored')}</row>"
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(
            f"<row>{header and build_text_cells(*header.split(','))}</row>{rows_xml}"
        ),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": (
            f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;kWh&quot;"/></numFmts><cellXfs>'
            '<xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_corrupt_workbooks() -> dict[str, bytes]:
    """Build deliberately corrupt workbooks that trigger low-level decoding errors."""
    valid_workbook = build_workbook(
        f"<row>{build_text_cells('B', 'd', '2025-01-15', 'kW', '1')}</row>"
    )
    codec_offset = valid_workbook.index(b"PK\x01\x02") + 10
    return {
        "other codec.xlsx": valid_workbook[:codec_offset]
        + b"\x0c"
        + valid_workbook[codec_offset + 1 :],
        "far row.xlsx": build_workbook(
            '<row r="99999999999999999999"><c><v>1</v></c></row>'
        ),
        "minus one.xlsx": build_workbook(
            '<row><c t="s"><v>-1</v></c></row>', "<si><t>B</t></si>"
        ),
    }
