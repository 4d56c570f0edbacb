"""Declared columns and types of the twelve MIS sheets and the attendance and cutting sheets.

Every report reads its inputs through these schemas, so a sheet that lost a
column or changed a type fails early with a clear message instead of giving a
quietly wrong figure. Codes are case-sensitive text, ids and quantities are
64-bit integers, money is decimal(12,4) and hours decimal(9,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(12, 4)
_HOURS = T.DecimalType(9, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACTORY_MASTER = _schema(
    ("Factory_ID", _S), ("Factory_Name", _S), ("Location", _S), ("Factory_Type", _S),
    ("Production_Line_Count", _L), ("Established_Date", _D),
)

LINE_MASTER = _schema(
    ("Line_ID", _S), ("Factory_ID", _S), ("Line_Name", _S), ("Line_Type", _S),
    ("Floor_No", _L), ("Machine_Count", _L), ("Capacity_Per_Hour", _L), ("Commission_Date", _D),
)

BUYER_MASTER = _schema(
    ("Buyer_ID", _S), ("Buyer_Name", _S), ("Country", _S), ("Payment_Terms", _S),
    ("Onboard_Date", _D),
)

STYLE_MASTER = _schema(
    ("Style_ID", _S), ("Buyer_ID", _S), ("Garment_Type", _S), ("Sleeve_Type", _S),
    ("Neck_Type", _S), ("Fabric_Type", _S), ("Season", _S), ("SMV", T.DecimalType(6, 2)),
)

ORDER_MASTER = _schema(
    ("Order_ID", _L), ("Buyer_ID", _S), ("Style_ID", _S), ("Order_Qty", _L),
    ("Order_Date", _D), ("Shipment_Date", _D), ("Ex_Factory_Date", _D), ("Order_Status", _S),
    ("Unit_Price_USD", _MONEY), ("Last_Updated", _TS),
)

PRODUCTION_DATA = _schema(
    ("Run_ID", _L), ("Production_Date", _D), ("Shift", _S), ("Factory_ID", _S), ("Line_ID", _S),
    ("Order_ID", _L), ("Style_ID", _S), ("Target_Qty", _L), ("Plan_Qty", _L), ("Actual_Qty", _L),
    ("Reject_Qty", _L), ("Alter_Qty", _L), ("Manpower", _L), ("Working_Hours", _HOURS),
    ("Overtime_Hours", _HOURS), ("Remarks", _S), ("Entry_Time", _TS),
)

QUALITY_DATA = _schema(
    ("Inspection_ID", _L), ("Inspection_Date", _D), ("Factory_ID", _S), ("Line_ID", _S),
    ("Order_ID", _L), ("Style_ID", _S), ("Inspection_Stage", _S), ("Defect_Type", _S),
    ("Inspection_Qty", _L), ("Defect_Qty", _L), ("Reject_Qty", _L), ("Inspector_Code", _S),
    ("Entry_Time", _TS),
)

SUPPLIER_MASTER = _schema(
    ("Supplier_ID", _S), ("Supplier_Name", _S), ("Country", _S), ("Supplier_Category", _S),
    ("Supplier_Status", _S), ("Lead_Time_Days", _L),
)

INVENTORY_ITEM_MASTER = _schema(
    ("Item_ID", _S), ("Item_Name", _S), ("Item_Category", _S), ("Unit_Of_Measure", _S),
    ("Minimum_Stock", _L), ("Maximum_Stock", _L), ("Supplier_ID", _S), ("Active_Status", _S),
)

INVENTORY_TRANSACTION = _schema(
    ("Transaction_ID", _L), ("Item_ID", _S), ("Transaction_Date", _D), ("Transaction_Type", _S),
    ("Transaction_Status", _S), ("Quantity", T.DecimalType(18, 4)), ("Unit_Cost_USD", _MONEY),
    ("Reference_No", _S), ("Entry_Time", _TS),
)

PURCHASE_DATA = _schema(
    ("Purchase_ID", _L), ("PO_Number", _S), ("Supplier_ID", _S), ("Item_ID", _S),
    ("Order_Qty", _L), ("Received_Qty", _L), ("Unit_Cost_USD", _MONEY), ("PO_Date", _D),
    ("Expected_Date", _D), ("Received_Date", _D), ("Purchase_Status", _S),
)

EMPLOYEE_MASTER = _schema(
    ("Employee_ID", _L), ("Factory_ID", _S), ("Line_ID", _S), ("Department", _S),
    ("Designation", _S), ("Employment_Status", _S), ("Join_Date", _D), ("Exit_Date", _D),
)

ATTENDANCE_DATA = _schema(
    ("Attendance_ID", _L), ("Attendance_Date", _D), ("Employee_ID", _L), ("Factory_ID", _S), ("Department", _S),
    ("Shift", _S), ("Attendance_Status", _S), ("In_Time", _TS), ("Out_Time", _TS), ("Entry_Time", _TS),
)

CUTTING_DATA = _schema(
    ("Cutting_ID", _L), ("Cutting_Date", _D), ("Factory_ID", _S), ("Line_ID", _S), ("Order_ID", _L),
    ("Style_ID", _S), ("Plan_Cut_Qty", _L), ("Cut_Qty", _L), ("Reject_Qty", _L),
    ("Plan_Fabric_Yards", T.DecimalType(12, 2)), ("Used_Fabric_Yards", T.DecimalType(12, 2)), ("Entry_Time", _TS),
)

# Table name -> declared schema, in the order of the source workbook's sheets.
TABLES: dict[str, T.StructType] = {
    "factory_master": FACTORY_MASTER,
    "line_master": LINE_MASTER,
    "buyer_master": BUYER_MASTER,
    "style_master": STYLE_MASTER,
    "order_master": ORDER_MASTER,
    "production_data": PRODUCTION_DATA,
    "quality_data": QUALITY_DATA,
    "inventory_item_master": INVENTORY_ITEM_MASTER,
    "inventory_transaction": INVENTORY_TRANSACTION,
    "employee_master": EMPLOYEE_MASTER,
    "supplier_master": SUPPLIER_MASTER,
    "purchase_data": PURCHASE_DATA,
}

# The twelve sheets of the MIS load, and the two kept by the time office and the cutting room.
ALL_TABLES: dict[str, T.StructType] = {
    **TABLES,
    "attendance_data": ATTENDANCE_DATA,
    "cutting_data": CUTTING_DATA,
}

# Workbook sheet names of the tables, as the source workbook spells them.
SHEET_NAMES: dict[str, str] = {
    "factory_master": "01_Factory_Master",
    "line_master": "02_Line_Master",
    "buyer_master": "03_Buyer_Master",
    "style_master": "04_Style_Master",
    "order_master": "05_Order_Master",
    "production_data": "06_Production_Data",
    "quality_data": "08_Quality_Data",
    "inventory_item_master": "09_Inventory_Item_Master",
    "inventory_transaction": "10_Inventory_Transaction",
    "employee_master": "12_Employee_Master",
    "supplier_master": "15_Supplier_Master",
    "purchase_data": "16_Purchase_Data",
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of a table; KeyError names the known tables."""
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(ALL_TABLES)}") from None
