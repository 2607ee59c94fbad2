WITH audited AS {{build_peer_groups}}
SELECT * FROM {{nulls_of_audited}}
