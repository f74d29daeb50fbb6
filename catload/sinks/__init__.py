"""Writers for the target table, quarantine tables and external warehouses."""
