"""Golden dataset of nine fictional countries, with expected results small enough to verify by hand."""

from macropanel import Settings

CSV = """\
Country Name,Country Code,Indicator Name,Indicator Code,2000,2001, 2002 ,2003,2004,Continent,Notes
Alba,ALB,GDP,NY,100,110,121,133.1,146.41,Asia,steady growth
 Brel , BRL ,GDP,NY,500,400,300,200,100, Asia ,padded keys and a decline
"Cor, Rep.",COR,GDP,NY,200,,..,300,300,Asia,gap then flat
Dun,DUN,GDP,NY,0,-5,121,NaN,,Asia,one valid cell that ties with Alba
Esk,ESK,GDP,NY,800,801,900,1000,1200,Europe,growth
Fay,FAY,GDP,NY,90,80,70,,,Europe,decline that ends early
Gil,GIL,GDP,NY,,60,,50,40,Africa,no start year and a decline over a gap
Hox,HOX,GDP,NY,50,40,30,20,10,,null continent
World,WLD,GDP,NY,9000,8000,7000,6000,5000,Global,aggregate row
"""

SETTINGS_FILE = {"year_range": [2000, 2004], "top_n_year": 2002, "decline_years": 2}
SETTINGS = Settings(start_year=2000, end_year=2004, top_n_year=2002, decline_years=2)

TABLES = {
    "top_10": [(1, "Brel", 300), (2, "Alba", 121), (3, "Dun", 121)],
    "bottom_10": [(1, "Alba", 121), (2, "Dun", 121), (3, "Brel", 300)],
    "growth_rate": [
        ("Alba", 2001, 110, 10),
        ("Alba", 2002, 121, 10),
        ("Alba", 2003, 133.1, 10),
        ("Alba", 2004, 146.41, 10),
        ("Brel", 2001, 400, -20),
        ("Brel", 2002, 300, -25),
        ("Brel", 2003, 200, -33.33),
        ("Brel", 2004, 100, -50),
        ("Cor, Rep.", 2003, 300, 50),
        ("Cor, Rep.", 2004, 300, 0),
    ],
    "avg_continent": [
        ("Global", 7000),
        ("Europe", 617.62),
        ("Asia", 216.54),
        ("Africa", 50),
    ],
    "global_trend": [
        (2000, 1740),
        (2001, 1491),
        (2002, 1542),
        (2003, 1703.1),
        (2004, 1796.41),
    ],
    "fastest": [
        ("Europe", 890, 1200, 34.83, "*** FASTEST ***"),
        ("Asia", 800, 546.41, -31.7, ""),
    ],
    "decline": [
        ("Brel", "Asia", 2004, 100, 2),
        ("Fay", "Europe", 2002, 70, 2),
        ("Gil", "Africa", 2004, 40, 2),
        ("Hox", None, 2004, 10, 2),
    ],
    "contribution": [
        ("Europe", 4941, 60.83),
        ("Asia", 3031.51, 37.32),
        ("Africa", 150, 1.85),
    ],
}
