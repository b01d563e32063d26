-- Key and value exchanged.
SELECT seq, v AS new_k, k AS new_v FROM pairs
