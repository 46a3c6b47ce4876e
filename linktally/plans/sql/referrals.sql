-- The referrals of the first delivery from 2012-10 to 2015-04.
SELECT * FROM delivered_referrals WHERE NOT is_resent
