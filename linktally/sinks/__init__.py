"""Writers for report folders, merged files and snapshot tables, plus shared scratch storage."""
