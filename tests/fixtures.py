"""Small invented indicator tables with missing values, ties and odd names.

All rows are made up for the tests.  Years are 1995 and 1996.
"""

from __future__ import annotations

from wellspring.schemas import ACCESS_SCHEMA, SUPPLY_SCHEMA

ACCESS_CSV = """\
AAA,Alder,1996,20,40,20,20,0.2
BBB,Birch,1995,15,10,40,35,1.5
AAA,Alder,1995,15,45,30,10,0.2
BBB,Birch,1996,40,25,25,10,1.5
CCC,Cedar,1995,100,-,0,0,-0.1
CCC,Cedar,1996,99,-,1,0,-0.1
DDD,"Dune- North",1995,99,-,1,0,0.1
DDD,"Dune- North",1996,100,-,0,0,0.1
EEE,Elm,1995,100,-,0,0,-
EEE,Elm,1996,-,-,-,-,-
FFF,Fir,1995,-,-,-,-,-
FFF,Fir,1996,100,-,0,0,-
GGG,Gum,1995,100,0,0,0,0
GGG,Gum,1996,100,0,0,0,0
HHH,Hêtre,1995,60,20,15,5,2
HHH,Hêtre,1996,100,0,0,0,2
"""

SUPPLY_CSV = """\
id,name,yr,safe,premises,available,clean,piped,nonpiped
CCC,Cedar,1995,97,100,-,99,95,5
BBB,Birch,1995,-,3,20,-,30,8
AAA,Alder,1996,-,45,-,-,15,50
AAA,Alder,1995,-,3,-,-,7,20
DDD,"Dune- North",1995,98,100,-,99,100,0
EEE,Elm,1995,-,-,-,-,90,-
FFF,Fir,1995,-,-,-,-,-,-
GGG,Gum,1995,100,100,100,100,-,-
"""


def _split(line: str) -> list[str]:
    out, field, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append(field)
            field = ""
        else:
            field += ch
    out.append(field)
    return out


def _typed(csv_text: str, schema, skip_header: bool):
    lines = csv_text.splitlines()[1 if skip_header else 0 :]
    rows = []
    for line in lines:
        fields = _split(line)
        row = []
        for f, field in zip(fields, schema.fields):
            if field.dataType.typeName() == "string":
                row.append(f)
            elif f == "-":
                row.append(None)
            elif field.dataType.typeName() == "double":
                row.append(float(f))
            else:
                row.append(int(f))
        rows.append(tuple(row))
    return rows


ACCESS_ROWS = _typed(ACCESS_CSV, ACCESS_SCHEMA, skip_header=False)
SUPPLY_ROWS = _typed(SUPPLY_CSV, SUPPLY_SCHEMA, skip_header=True)


def access_df(spark):
    return spark.createDataFrame(ACCESS_ROWS, ACCESS_SCHEMA)


def supply_df(spark):
    return spark.createDataFrame(SUPPLY_ROWS, SUPPLY_SCHEMA)
