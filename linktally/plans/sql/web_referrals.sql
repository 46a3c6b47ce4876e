-- The referrals from named sites.
SELECT * FROM referrals WHERE kind = 'web'
