"""Small delivered fare files for tests.

Every row here is made up for the tests: short ids stand in for the
32-character digests, and the dirty lines imitate what real deliveries
contain.
"""

import os

HEADER = (
    "medallion,hack_license,vendor_id,pickup_datetime,payment_type,"
    "fare_amount,surcharge,mta_tax,tip_amount,tolls_amount,total_amount"
)

# A header, trips either side of midnight, one driver in two vehicles, one
# vehicle with two drivers, and a duplicate trip that counts twice.
TRIPS_1 = [
    HEADER,
    "M1,H1,V1,2013-01-01 00:00:00,cash,9.5,0,0.5,0,0,10",
    "M2,H1,V1,2013-01-01 23:59:59,card,40,0.5,0.5,4.2,4.8,50",
    "M1,H2,V2,2013-01-02 00:00:00,card,40,0,0.5,4.6,0,45.1",
    "M3,H3,V2,2013-01-02 08:00:00,cash,19.5,0,0.5,0,0,20",
    "M3,H3,V2,2013-01-02 08:00:00,cash,19.5,0,0.5,0,0,20",
]

# A header in the middle and six awkward trips that are all kept: a time in
# a daylight-saving gap, a refund, a tie for fifth place, a bad unused
# field, a padded total with an extra field, and an empty driver id.
TRIPS_2 = [
    "M4,H4,V1,2013-03-10 02:30:00,cash,34.5,0,0.5,0,0,35",
    "M4,H4,V1,2013-03-10 09:00:00,cash,-4.5,0,-0.5,0,0,-5",
    "medallion, hack_license, vendor_id",
    "M5,H5,V2,2013-03-10 10:00:00,card,20,0,0.5,4.5,0,25",
    "M6,H6,V2,2013-12-31 23:59:59,card,20,0,0.5,n/a,0,25",
    "M7,H7,V1,2013-12-31 12:00:00,cash,7,0,0.5,0,0, 7.5 ,extra",
    "M8,,V1,2013-12-31 13:00:00,cash,99.5,0,0.5,0,0,100",
]

# Ten lines, one of them blank, that are all dropped.
TRIPS_3 = [
    "M9,H9,V1,2013-01-01 10:00:00,cash",
    "",
    "M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,",
    "M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,abc",
    'M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,"1"',
    "M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,NaN",
    "M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,Infinity",
    "M9,H9,V1,2013-02-30 10:00:00,cash,1,0,0,0,0,1",
    "M9,H9,V1,2013,cash,1,0,0,0,0,1",
    "M9,H9,V1,,cash,1,0,0,0,0,1",
]

FILES = {"trips_1.csv": TRIPS_1, "trips_2.csv": TRIPS_2, "trips_3.csv": TRIPS_3}

DATE_TOTALS = {
    "2013-01-01": 60.0,
    "2013-01-02": 85.1,
    "2013-03-10": 55.0,
    "2013-12-31": 132.5,
}
DRIVER_TOTALS = {
    "": 100.0,
    "H1": 60.0,
    "H2": 45.1,
    "H3": 40.0,
    "H4": 30.0,
    "H5": 25.0,
    "H6": 25.0,
    "H7": 7.5,
}


def write_files(folder, files=None, bom=False, crlf=False):
    files = FILES if files is None else files
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    for name, lines in files.items():
        text = "".join(line + end for line in lines)
        if bom:
            text = "\ufeff" + text
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return folder


def line_rows(files=None):
    """The same files as fare-lines table rows (line_id, file_name, line_no, line)."""
    files = FILES if files is None else files
    rows, line_id = [], 0
    for name, lines in files.items():
        for number, line in enumerate(lines, start=1):
            rows.append((line_id, name, number, line))
            line_id += 1
    return rows
