SELECT DISTINCT * FROM subscriber_updates WHERE changed_at IS NOT NULL AND {{record_defect}} IS NULL
