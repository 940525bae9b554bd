SELECT league_id,
       list(struct_pack(transaction_id := transaction_id, type := type, status := status, creator := creator,
                        created := created, leg := leg, adds := adds, drops := drops, roster_ids := roster_ids)
            ORDER BY created NULLS FIRST, transaction_id NULLS FIRST, creator NULLS FIRST) AS league_transactions
FROM {{league_transaction}}
GROUP BY league_id
