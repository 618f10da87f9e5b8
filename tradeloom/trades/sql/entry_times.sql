SELECT lei, min(bank_entered_datetime) AS entered_at FROM entity_master WHERE lei IS NOT NULL GROUP BY lei
