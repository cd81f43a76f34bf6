"""Cleaning vocabularies and fixed values of the parcel warehouse.

Every token is compared after trimming spaces and upper-casing the raw text.
A label always matches its own upper-cased spelling as well as the listed
synonyms; anything else maps to ``UNKNOWN_LABEL``.
"""

from __future__ import annotations

UNKNOWN_LABEL = "Unknown"
UNKNOWN_ID = "UNKNOWN"

# Label vocabularies: label -> extra synonyms (English and Indonesian).
CUSTOMER_TYPE = {
    "Individual": ["PERSONAL", "PERORANGAN"],
    "Corporate": ["COMPANY", "PERUSAHAAN"],
    "Marketplace Seller": ["SELLER"],
    "E-Commerce Partner": ["ECOMMERCE PARTNER"],
}
GENDER = {
    "Male": ["M", "L", "LAKI-LAKI"],
    "Female": ["F", "P", "PEREMPUAN"],
}
BRANCH_TYPE = {
    "Main Branch": ["MAIN", "CABANG UTAMA"],
    "Outlet": ["AGENT", "AGEN"],
    "Warehouse": ["GUDANG"],
    "Sorting Center": [],
}
SERVICE_CATEGORY = {
    "Regular": ["REG"],
    "Express": ["EXP"],
    "Economy": ["ECO"],
    "Cargo": ["TRUCKING"],
}
VEHICLE_TYPE = {
    "Motorcycle": ["MOTOR", "SEPEDA MOTOR"],
    "Car": ["MOBIL"],
    "Van": [],
    "Truck": ["TRUK"],
}
EMPLOYEE_STATUS = {
    "Permanent": ["TETAP"],
    "Contract": ["KONTRAK"],
    "Outsourced": ["OUTSOURCE"],
}
PACKAGE_TYPE = {
    "Document": [],
    "Parcel": [],
    "Electronics": [],
    "Food": [],
    "Cargo": [],
    "Fragile Goods": [],
    "Clothing": [],
    "Spare Parts": [],
}
PACKAGE_CATEGORY = {
    "Small": [],
    "Medium": [],
    "Large": [],
    "Cargo": [],
}
PAYMENT_METHOD = {
    "Cash": ["TUNAI"],
    "Bank Transfer": ["TRANSFER"],
    "E-Wallet": ["EWALLET", "OVO", "GOPAY", "DANA"],
    "COD": ["CASH ON DELIVERY"],
    "Virtual Account": ["VA"],
    "Corporate Billing": [],
}
PAYMENT_CHANNEL = {
    "Outlet": ["GERAI"],
    "Mobile App": ["APP"],
    "Website": [],
    "Marketplace": [],
    "Corporate System": ["CORPORATE"],
}
PAYMENT_STATUS = {
    "Paid": ["LUNAS"],
    "Unpaid": ["BELUM BAYAR"],
    "Pending": [],
}
REFUND_STATUS = {
    "Refunded": ["SUDAH REFUND"],
    "Not Refunded": ["NO", "N", "TIDAK"],
}

# Shipment status synonyms: (code, name, synonyms). The code is the first
# synonym; the name also matches its own upper-cased spelling.
SHIPMENT_STATUS = [
    ("DLV", "Delivered", ["DLV", "TERKIRIM", "SAMPAI"]),
    ("ONP", "On Process", ["ONP", "DALAM PERJALANAN", "ON_PROCESS"]),
    ("TRN", "In Transit", ["TRN", "TRANSIT"]),
    ("OFD", "Out For Delivery", ["OFD", "ANTAR KE PENERIMA"]),
    ("FAIL", "Failed", ["FAIL", "GAGAL"]),
    ("RTR", "Returned", ["RTR", "RETUR"]),
    ("CANCEL", "Cancelled", ["CANCEL", "BATAL"]),
]

# City and branch-name aliases: label -> accepted upper-cased spellings.
CITY_ALIASES = {
    "Jakarta Pusat": ["JKT PUSAT", "JAKARTA-PUSAT", "JAKARTA PUSAT"],
    "Jakarta": ["JKT", "DKI JAKARTA"],
}
BRANCH_NAME_ALIASES = {
    "LDR Jakarta Pusat": ["LDR JKT PUSAT", "LDR JAKARTA-PUSAT"],
}

# Tokens read as true for flags; everything else, NULL included, is false.
TRUE_TOKENS = ["YES", "Y", "ACTIVE", "AKTIF", "1", "TRUE"]
# The cash-on-delivery availability flag of a service has its own tokens.
COD_AVAILABLE_TRUE_TOKENS = ["YES", "Y", "TRUE", "1", "AVAILABLE"]

# Accepted date forms, tried in this order; day comes before month.
DATE_FORMATS = [
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy/M/d",
    "d/M/yyyy",
    "d-M-yyyy",
    "MMM d yyyy",
    "MMM d, yyyy",
]

# Delivery-day estimate by service code, used when the feed gives none.
DEFAULT_ESTIMATED_DAYS = {
    "SDS": 0,
    "EXP": 1,
    "REG": 3,
    "COD": 3,
    "ECO": 5,
    "CARGO": 6,
    "TRK": 7,
}

# Bank name imputed from the cleaned payment method when none is given.
BANK_BY_METHOD = {
    "Cash": "Not Applicable",
    "COD": "Not Applicable",
    "Bank Transfer": "Unknown Bank",
    "Virtual Account": "Unknown Bank",
    "E-Wallet": "Unknown E-Wallet",
}

# Members added when the master feed lacks them.
UNKNOWN_STATUS_ROW = {
    "status_code": "UNKNOWN",
    "status_name": "Unknown",
    "status_category": "Unknown",
    "status_description": "Unmapped shipment status",
}
UNKNOWN_COURIER_ROW = {
    "courier_id": "UNKNOWN",
    "courier_name": "Unknown Courier",
    "gender": "Unknown",
    "phone": "Unknown",
    "branch_id": "UNKNOWN",
    "vehicle_type": "Unknown",
    "hire_date": None,
    "employee_status": "Unknown",
    "is_active": False,
}
