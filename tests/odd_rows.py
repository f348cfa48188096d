"""Small source extracts covering edge cases. All names, numbers and malformed lines are synthetic."""

from datetime import date

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
LONG_NAME = "Bartholomew" * 30
JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)
BIRTH_DATE = date(1980, 2, 29)

CUSTOMERS = [
    (1, "K1", " Ann ", "Lee\t", " s", "f ", FEB),
    (1, "K0", "Old", "Record", "M", "M", JAN),
    (1, "K1", "Undated", "Record", "M", "M", None),
    (2, "k2 ", "Anne", "Lee\t", "Married", None, JAN),
    (2, "k2 ", "Anne", "Lee\t", "Married", None, JAN),
    (3, "K3", " Zoë", "Ruß", "M", "x", JAN),
    (3, "K3", "Abe", "Ruß", "S", "F", JAN),
    (4, " K4", "", None, "", " ", None),
    (5, "k0", "𠮷田", "ルヴ", None, "m", JAN),
    (6, "K6", "吉田", "ルヴ", "s", "M", JAN),
    (7, "K7", LONG_NAME, "Xy", "S", "F", JAN),
    (8, "K7 ", LONG_NAME.upper(), "Yx", "S", "F", JAN),
    (9, "  ", "n/a", "Blank", "S", "F", JAN),
    (-10, "", "Minus", "Blank", "S", "F", date(1500, 1, 1)),
    (2**62, "K11", "Ann", "Lee\t", "S", "F", date(9999, 12, 31)),
    (None, "K1", "No", "Id", "S", "F", MAR),
    (None, None, None, None, None, None, None),
]

NEXT_CUSTOMERS = [
    (1, "K1", "Ann", "Lee\t", "S", "F", FEB),
    (2, None, "Anne", "Li", "m", None, JAN),
    (3, "K3", "Backdated", "Ruß", "M", "x", date(2019, 1, 1)),
    (4, " K4", None, "", "", " ", None),
    (5, "k0", "𠮷田", "ルヴ", None, "m", None),
    (0, "K00", "New", "Below", "S", "F", MAR),
    (300_000, "K12", "New", "Above", "S", "F", MAR),
    (300_000, "K12", "New", "Above", "S", "F", MAR),
    (None, None, None, None, None, None, None),
]

PRODUCTS = [
    (10, "AB-CD-P1", "Tent Red", 5, "M ", JAN, date(2001, 1, 1)),
    (11, "ab-cd-p1 ", " Tent Blue", None, "r", FEB, None),
    (12, "AB-CD-P1", "Tent Green", 7, "T", FEB, None),
    (12, "AB-CD-P1", "Tent Green", 7, "T", FEB, MAR),
    (13, "EF-GH-P1", "Second Category ", -3, "S", FEB, None),
    (None, "AB-CD-P2", None, INT_MAX, None, None, None),
    (14, "AB-CD-P2", "Undated Too", 0, "X", None, None),
    (15, "AB-CD-P2", "Stove", 9, "Road", MAR, None),
    (16, "ZZ-ZZ-P3", "Unknown Category", 1, "m", date(2030, 1, 1), None),
    (17, "AB-C", "Cut Short", 1, "M", JAN, None),
    (18, "EF-GH-UNSOLD", "n/a", INT_MIN, "M", date(1582, 10, 10), None),
]

SALES = [
    ("O1", "P1", 1, 20200115, 20200117, 20200120, 20, 2, 10),
    ("O1", "P1", 1, 20200115, 20200117, 20200120, 20, 2, 10),
    ("O1", "p2 ", 2, 20200229, 20200228, None, None, 2, 10),
    ("o1", "P1", 1, 20200201, 0, -1, 50, 2, -10),
    ("O2", "P1", 1, 20200201, 20200201, 20200131, -7, 2, None),
    ("O2", "P2", 1, 20210201, 20210301, 20500102, 20, 0, None),
    ("O3", "P1", 3, 20230229, 2023011, 202301011, 25, None, 10),
    ("O3", "P2", 3, 20111230, 20111231, 20111231, 1, 99999, 99999),
    ("O4", " P1", 99, 20241231, 20250101, 20250101, 0, 1, 0),
    ("O5", "P3", None, 20250101, 20250101, 20250101, 20, -2, 10),
    ("O6", "", 2**62, 20620101, 20620101, 19000100, INT_MIN, -1, -1),
    ("O7", "P3", -10, 10000101, 99991231, 15821010, 1, 1, INT_MIN),
    ("O8", "P3", 5, 20221301, 20220100, INT_MAX, 5, 1, 5),
    ("O9", "P3", 5, 20220301, 20220302, 20220303, 5, 1, 5),
    ("O10", "P3", 5, 20230301, 20230302, 20230303, None, None, None),
    ("", "GONE", 6, INT_MIN, 20230302, 20230303, 5, 1, 5),
    (None, "P3", 6, 20230330, 20230402, 20230403, 5, 1, 5),
]

LATE_SALES = [
    ("o1 ", "P1", 1, 20240115, 20240117, 20240120, 30, 3, 10),
    ("O8", "P3", 5, 20221201, 20221202, 20221203, 5, 1, 5),
    ("O9", "P3", 5, 20220301, 20220302, 20220303, 5, 1, 5),
    ("O11", "P2", 7, 0, 0, 0, 5, 1, 5),
    ("O11", "P2", 7, 0, 0, 0, 5, 1, 5),
    (None, "P3", 6, 20230330, 20230402, 20230403, 5, 1, 5),
]

DEMOGRAPHICS = [
    ("NASK1", BIRTH_DATE, "Male"),
    ("nask1 ", BIRTH_DATE, "Male"),
    ("K1", date(1970, 1, 1), " female "),
    ("K2", BIRTH_DATE, "F"),
    ("K2", date(1970, 1, 1), "\tF"),
    ("K3", date(2025, 1, 2), "m"),
    (" NASK4", date(2025, 1, 1), ""),
    ("NASNASK6", date(1923, 12, 31), None),
    ("K0", date(1924, 1, 1), "?"),
    ("K6", date(1924, 1, 1), "MALE"),
    ("K7", date(1990, 1, 2), "F"),
    ("K11", BIRTH_DATE, "F"),
    ("NAS", date(1900, 1, 1), "F"),
    (None, None, None),
]

LOCATIONS = [
    ("K-1", "us"),
    ("K-1", "us"),
    ("-k-2 ", " GERMANY "),
    ("K-2", " Norway"),
    ("K3", "  "),
    ("K-6", "日本"),
    ("K-7", None),
    ("K-99", ""),
    (None, "Norway"),
]

CATEGORIES = [
    ("AB_CD", "Shelter", "Tents", "Yes"),
    ("AB_CD", "Shelter", "Tents", "Yes"),
    ("ef_gh ", " Kitchen", "Stoves ", None),
    ("EF_GH", "Kitchen", "", " "),
    (None, "Nowhere", None, "no"),
]

CSV_FILES = {
    ("customers.csv", "crm_cust_info"): [
        "1,K1,Header,Is,Never,Read,2020-01-01\r",
        '1,K1, Ann ,"Lee",S,F,2020-02-29\r',
        "+0000000000000000000002,K2,,,,,",
        '3,K3,"Lee, Ann",X,S,F,2020-01-01',
        "4,K4,A,B,S,F,2023-02-29",
        "5,K5,A,B,S,F,2023-2-1",
        "6,K6,A,B,S,F,0000-01-01",
        "7,K7," + "𠮷" * 50 + ",B,S,F,2020-01-31",
        "8,K8," + "x" * 50 + " ,B,S,F,2020-01-01",
        "9.0,K9," + "x" * 51 + ",B,S,F,2020-01-01",
        "9223372036854775808,K10,A,B,S,F,2020-01-01",
        "11,K11,A,B,S,F,2020-01-01\r\r",
    ],
    ("products.csv", "crm_prd_info"): ["", "10,AB-CD-P1,Tent,5,M ,2020-01-01,"],
    ("sales.csv", "crm_sales_details"): [
        "a,b,c,d,e,f,g,h,i",
        "O1,P1,1,20200115,20200117,20200120,20,2,10\r",
        "O1,P1,1,20200115,20200117,20200120,20,2,10",
        "O2,p1 ,2,-0,0,-1,-2147483648,2147483647,+1",
        ",,,,,,,,",
        "",
        "\r",
        " ",
        "a,b,c,d,e,f,g,h,i",
        *[
            f"O3,P1,1,1,1,1,1,1,{bad_value}"
            for bad_value in (" 1", "1 ", "1e3", "-", "٣", "0x1", "2147483648")
        ],
        "O3,P1,1,1,1,1,1,1",
        "O3,P1,1,1,1,1,1,1,1,",
    ],
    ("locations.csv", "erp_loc_a101"): [
        "CID,CNTRY",
        "K-1,US",
        "CID,CNTRY",
        "K-2,a\rb\r\r",
        ",",
    ],
    ("categories.csv", "erp_px_cat_g1v2"): [
        "ID,CAT,SUBCAT,MAINTENANCE",
        "AB_CD,Shelter,Tents,Yes",
    ],
    ("notes.csv", "CRM_CUST_INFO"): ["header", "1,K1,A,B,S,F,2020-01-01"],
}

EDGE_CASE_EXTRACTS = {
    "crm_cust_info": CUSTOMERS,
    "crm_cust_info_next": NEXT_CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "crm_sales_details_late": LATE_SALES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "erp_px_cat_g1v2": CATEGORIES,
    "source_file_lines": [
        (file_name, line_no, table, text)
        for (file_name, table), lines in CSV_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ],
}

# The same extracts with nulls on both sides of every foreign key. Orphan checks treat these as unknown.
NULL_KEY_EXTRACTS = {
    **EDGE_CASE_EXTRACTS,
    "crm_cust_info": [*CUSTOMERS, (12, None, "No", "Number", "S", "F", JAN)],
    "crm_prd_info": [*PRODUCTS, (19, None, "No Key", 1, "M", JAN, None), (None,) * 7],
    "crm_sales_details": [*SALES, (None,) * 9, (None,) * 9],
}
