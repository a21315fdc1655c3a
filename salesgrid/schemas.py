"""Typed schemas of the eleven raw CRM tables.

Each raw table holds the latest state of one CRM object, keyed by a text ``id`` (three-character
object prefix plus fifteen case-sensitive characters), plus ``loaded_at``: the time the row was
last written by a load.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Business columns of each raw table, in stored order (loaded_at follows them).
RAW_COLUMNS: dict[str, str] = {
    "users": "id string, name string, email string, username string, department string, user_role_id string, "
             "manager_id string, is_active boolean, created_date timestamp_ntz",
    "accounts": "id string, name string, industry string, type string, number_of_employees int, "
                "annual_revenue decimal(15,2), billing_street string, billing_city string, billing_state string, "
                "billing_postal_code string, billing_country string, owner_id string, created_date timestamp_ntz, "
                "last_modified_date timestamp_ntz",
    "contacts": "id string, account_id string, first_name string, last_name string, email string, phone string, "
                "title string, department string, lead_source string, owner_id string, created_date timestamp_ntz",
    "leads": "id string, last_name string, first_name string, company string, title string, email string, "
             "phone string, status string, rating string, lead_source string, industry string, "
             "annual_revenue decimal(15,2), number_of_employees int, street string, city string, state string, "
             "postal_code string, country string, description string, owner_id string, is_converted boolean, "
             "converted_account_id string, converted_contact_id string, converted_opportunity_id string, "
             "converted_date date, created_date timestamp_ntz, last_modified_date timestamp_ntz, is_deleted boolean",
    "campaigns": "id string, name string, type string, status string, start_date date, end_date date, "
                 "is_active boolean, description string, budgeted_cost decimal(15,2), actual_cost decimal(15,2), "
                 "expected_revenue decimal(15,2), number_sent int, parent_id string, owner_id string, "
                 "created_date timestamp_ntz, last_modified_date timestamp_ntz, is_deleted boolean",
    "campaign_members": "id string, campaign_id string, lead_id string, contact_id string, status string, "
                        "has_responded boolean, created_date timestamp_ntz, last_modified_date timestamp_ntz",
    "products": "id string, name string, product_code string, family string, description string, "
                "is_active boolean, created_date timestamp_ntz",
    "pricebook_entries": "id string, product2_id string, unit_price decimal(15,2), is_active boolean",
    "opportunities": "id string, account_id string, name string, stage_name string, amount decimal(15,2), "
                     "probability int, close_date date, type string, lead_source string, owner_id string, "
                     "is_closed boolean, is_won boolean, created_date timestamp_ntz, "
                     "last_modified_date timestamp_ntz",
    "opportunity_line_items": "id string, opportunity_id string, product2_id string, quantity int, "
                              "unit_price decimal(15,2), total_price decimal(15,2)",
    "tasks": "id string, who_id string, what_id string, owner_id string, subject string, status string, "
             "priority string, type string, activity_date date, description string, "
             "call_duration_in_seconds int, created_date timestamp_ntz",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Extract object name -> raw table it loads into.
OBJECT_TABLES: dict[str, str] = {
    "Account": "accounts",
    "Opportunity": "opportunities",
    "CampaignMember": "campaign_members",
}


def table_named(name: str) -> str | None:
    """The raw table that a file or folder name means, as one record or many and in any spelling: ``users.json``,
    ``CampaignMember`` or ``opportunity_line_item``. None if there is none."""
    wanted = name.removesuffix(".json").replace("_", "").lower()
    for table in RAW_TABLES:
        many = table.replace("_", "")
        if wanted in (many, many[:-3] + "y" if many.endswith("ies") else many[:-1]):
            return table
    return None


_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def schema_from_columns(ddl: str) -> StructType:
    """A StructType from ``"name type, name type"`` with the column types used here (no session needed)."""
    fields = []
    for name, type_name in re.findall(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|\w+)", ddl):
        m = _DECIMAL.fullmatch(type_name)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def raw_schema(table: str, with_loaded_at: bool = True) -> StructType:
    ddl = RAW_COLUMNS[table] + (", loaded_at timestamp_ntz" if with_loaded_at else "")
    return schema_from_columns(ddl)


def raw_column_names(table: str, with_loaded_at: bool = True) -> list[str]:
    return [f.name for f in raw_schema(table, with_loaded_at).fields]


def snake_case(field_name: str) -> str:
    """Map an extract field name to its column name: ``StageName`` -> ``stage_name``,
    ``Product2Id`` -> ``product2_id``, ``Region__c`` -> ``region__c``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field_name).lower()


def pascal_case(column_name: str) -> str:
    """Inverse of :func:`snake_case`: ``stage_name`` -> ``StageName``, ``region__c`` -> ``Region__c``
    (custom fields keep their ``__c`` suffix)."""
    if column_name.endswith("__c"):
        return pascal_case(column_name[:-3]) + "__c"
    return "".join(part[:1].upper() + part[1:] for part in column_name.split("_"))
