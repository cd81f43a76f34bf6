"""parcelhouse: a Spark warehouse for parcel-logistics feeds.

Cleans dirty carrier feeds into typed tables, loads a star schema in full or
incrementally (Type 1 dimension upserts, append-only fact), audits each load and
reports on revenue, services, branches, couriers and delays.
"""
