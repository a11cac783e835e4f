SELECT l.*, o.email AS owner_email FROM ledger l JOIN owners o ON l.owner_id = o.owner_id
ORDER BY uploaded_at DESC, file_id DESC
