"""Build small synthetic .xlsx workbooks for tests."""

from __future__ import annotations

from pathlib import Path
from zipfile import ZipFile

_MAIN_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

_PARTS = {
    "xl/workbook.xml": f"""<workbook {_MAIN_NS} {_RELATIONSHIPS_NS}><sheets>
        <sheet name="说明" sheetId="1" r:id="rId1"/><sheet name="预测明细" sheetId="2" r:id="rId2"/>
        </sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="rId1" Target="/xl/worksheets/notes.xml"/>
        <Relationship Id="rId2" Target="worksheets/detail.xml"/>
        </Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {_MAIN_NS}>
        <si><t>SKU</t></si>
        <si><r><t>预测</t></r><r><t xml:space="preserve">销量 </t></r><rPh><t>reading aid</t></rPh></si>
        <si><t>月份</t></si></sst>""",
    "xl/styles.xml": f"""<styleSheet {_MAIN_NS}>
        <numFmts><numFmt numFmtId="164" formatCode="yyyy-mm"/>
        <numFmt numFmtId="165" formatCode="0 &quot;days&quot;;[Red]0"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
        </styleSheet>""",
    "xl/worksheets/notes.xml": f"""<worksheet {_MAIN_NS}><sheetData>
        <row><c t="inlineStr"><is><t>no forecast</t></is></c><c t="b"><v>1</v></c><c r="AA1"><v>27</v></c></row>
        </sheetData></worksheet>""",
    "xl/worksheets/detail.xml": f"""<worksheet {_MAIN_NS}><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
            <c r="D1" s="1"/></row>
        <row r="2"><c r="A2" t="inlineStr"><is><t>A &amp; B</t></is></c><c r="B2"><v>1.5E-3</v></c>
            <c r="C2" s="1"><v>46113</v></c></row>
        <row r="3"><c r="A3" s="1"/></row>
        <row r="5"><c r="C5" s="2"><v>46113.5</v></c></row>
        <row r="6"><c r="A6" t="str"><f>UPPER("c")</f><v>C</v></c><c r="B6" s="3"><v>12</v></c></row>
        </sheetData></worksheet>""",
}


def write_workbook(path: Path) -> str:
    """Write a workbook with a notes sheet and a three-row forecast sheet, covering each cell type."""
    with ZipFile(path, "w") as archive:
        for name, xml in _PARTS.items():
            archive.writestr(name, xml)
    return str(path)
