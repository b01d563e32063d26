-- Records with 'd' <= k <= 'm' by code point.
SELECT seq, k, v FROM pairs WHERE k >= 'd' AND k <= 'm'
