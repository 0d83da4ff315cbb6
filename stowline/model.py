"""The self-storage data model: two legacy source exports and five related target tables.

facility 1--* unit 1--* rental_contract 1--* rental_invoice
            tenant 1--* rental_contract
"""

from __future__ import annotations

from stowline.schema import (
    MONEY,
    Export,
    ExportField,
    Field,
    Table,
    foreign_key,
    primary_key,
)

# Source schemas, with the header names used by the legacy system.
UNIT_EXPORT = Export(
    name="unit_export",
    file_kind="unit",
    staging_table="raw_unit",
    fields=(
        ExportField("facility_name", "facilityName"),
        ExportField("unit_number", "unitNumber", "int"),
        ExportField("unit_size", "unitSize"),
        ExportField("unit_type", "unitType"),
    ),
)
RENT_ROLL = Export(
    name="rent_roll",
    file_kind="rent_roll",
    staging_table="raw_rent_roll",
    fields=(
        ExportField("facility_name", "facilityName"),
        ExportField("unit_number", "unitNumber", "int"),
        ExportField("first_name", "firstName"),
        ExportField("last_name", "lastName"),
        ExportField("phone", "phone"),
        ExportField("email", "email"),
        ExportField("rent_start_date", "rentStartDate"),
        ExportField("rent_end_date", "rentEndDate"),
        ExportField("monthly_rent", "monthlyRent", "double"),
        ExportField("current_rent_owed", "currentRentOwed", "double"),
    ),
)
EXPORTS = (UNIT_EXPORT, RENT_ROLL)

# Column names, types and length limits of the target database.
FACILITY = Table(
    "facility",
    (
        primary_key("facilityid"),
        Field("name", "string", required=True, unique=True, max_length=100),
    ),
)
UNIT = Table(
    "unit",
    (
        primary_key("unitid"),
        foreign_key(FACILITY),
        Field("number", "string", required=True, max_length=10),
        Field("unitwidth", "double"),
        Field("unitlength", "double"),
        Field("unitheight", "double"),
        Field("unittype", "string", max_length=20),
        Field("monthlyrent", MONEY),
    ),
)
TENANT = Table(
    "tenant",
    (
        primary_key("tenantid"),
        Field("firstname", "string", max_length=50),
        Field("lastname", "string", max_length=50),
        Field("email", "string", max_length=100),
        Field("phone", "string", max_length=20),
    ),
)
CONTRACT = Table(
    "rental_contract",
    (
        primary_key("rentalcontractid"),
        foreign_key(UNIT),
        foreign_key(TENANT),
        Field("startdate", "timestamp_ntz", required=True),
        Field("enddate", "timestamp_ntz"),
        Field("currentamountowed", MONEY),
    ),
)
INVOICE = Table(
    "rental_invoice",
    (
        primary_key("invoiceid"),
        foreign_key(CONTRACT),
        Field("invoiceduedate", "timestamp_ntz", required=True),
        Field("invoiceamount", MONEY),
        Field("invoicebalance", MONEY),
    ),
)

# In dependency order: parent tables before child tables.
TARGET_TABLES = (FACILITY, UNIT, TENANT, CONTRACT, INVOICE)

# Natural keys that identify source records before surrogate keys are generated.
UNIT_NATURAL_KEY = ("facility_name", "unit_number")
RENTAL_NATURAL_KEY = (*UNIT_NATURAL_KEY, "startdate")
PERSON_NATURAL_KEY = ("firstname", "lastname", "email")
TENANT_NATURAL_KEY = (*PERSON_NATURAL_KEY, "phone")

# Maps each dimension column to its letter in a size legend such as "(WxLxH)".
DIMENSIONS = {"unitwidth": "W", "unitlength": "L", "unitheight": "H"}
