-- uses: _account_replay
SELECT seq, action, email, accepted, message FROM _account_replay
