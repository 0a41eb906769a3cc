"""Lines labelled by hand, from which the random field for personal data learns.

Spans are written ``{kind:text}``.  The lines hold usual forms, forms that fixed
patterns miss (phone numbers without a plus sign, addresses without a dot or with
letters outside ASCII, cards grouped by dots, IPv6), and numbers that are nobody's.
All names, addresses and numbers are made up.
"""

LINES = """\
Call {phone:555-010-9999} after six
my number is {phone:555-014-2231}, ask for Ann
{phone:212-555-0147}
Phone: {phone:(555) 010-9999}
You can reach the office at {phone:(212) 555-0188} or by mail
{phone:(030) 1234567} is the front desk
Fax {phone:(040) 765 4321}
Tel. {phone:555.010.9999}
mobile {phone:555.013.4242} or home {phone:555.019.1111}
Dial {phone:0049 30 1234567} from abroad
{phone:0049 89 7654321}
Notruf der Werkstatt: {phone:0049 171 5550123}
appelez le {phone:06 12 34 56 78} demain
Tél. {phone:01 98 76 54 32}
{phone:04 11 22 33 44} ou {phone:06 99 88 77 66}
mon numéro est le {phone:07 31 41 59 26}
{phone:02 71 82 81 82}
Unter {phone:030/1234567} erreichen Sie uns
Büro {phone:089/7654321}, werktags
ring {phone:020 7946 0123} before noon
The clinic ({phone:020 7946 0999}) is open
text {phone:07700 900123} for details
{phone:07700 900456}
llame al {phone:912 345 678} por la tarde
{phone:1-800-555-0199} is free of charge
hotline {phone:1-888-555-0123}
Call {phone:+1 555 010 9999} now
{phone:+1 (555) 010-9999}
contact {phone:+49 30 1234567} or {phone:+44 20 7946 0123}
{phone:+15550109999}
write to {email:ann@host.example} today
{email:bob.smith@mail.example}
E-Mail: {email:info@shop.example}, Antwort folgt
mail <{email:carol_99@host.example}>
escriba a {email:josé@correo.example} por favor
{email:jürgen@bücher.example} hat geschrieben
an {email:anna@müller.example} senden
log in as {email:root@localhost} first
{email:admin@intranet} answers within a day
send it to {email:dave [at] host.example} please
{email:erin [at] mail.example}
ask {email:frank(at)host.example} about it
{email:grace(at)shop.example}
{email:heidi[at]host.example} or the desk
card {card:4111 1111 1111 1111} was charged
{card:4111-1111-1111-1111}
paid with {card:4111.1111.1111.1111} on Monday
{card:5555.5555.5555.4444}
number {card:4111/1111/1111/1111}, valid until 2030
{card:5555/5555/5555/4444}
the card {card:4111_1111_1111_1111} is blocked
login from {ip:10.0.0.1} at night
{ip:192.168.1.20} is the printer
server {ip:2001:db8::1} is down
{ip:fe80::1ff:fe23:4567:890a}
requests from {ip:2001:db8:85a3::8a2e:370:7334} were refused
ping {ip:2001:db8:0:1:1:1:1:1} and wait
The meeting is on 2024-05-17 at 10:30
on 17.05.2024 we moved to a new house
05/17/2024
from 1999 to 2004 there were 12 teams
1999-2004
pages 12-15 and 118-121
see section 4.2.1 of version 3.11.4
Licensed under CC BY-NC 4.0.
version 3.
It costs $1,299.99 or 1.299,99 euros
the sum of 1 000 000 was paid in 12 parts
10 20 30 40 50 60
0 0 1 0 1 1 0 0
12 15 18 21 24 27 30
0.5 and 0.25 of it
07 - 12
3.14159 and 2.71828
ISBN 978-3-16-148410-0
ISBN 0-306-40615-2
order 1234567890 has shipped
item 9807915762804490 is out of stock
9807915762804490
invoice 2024-000123 of 1 March
ZIP 12345-6789
they won 3-2 after 90 minutes
between 52.5200 and 13.4050 degrees
id 550e8400-e29b-41d4-a716-446655440000
token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
at 10:30:15 the train left
the device 00:1a:2b:3c:4d:5e was found
room 101, floor 3, desk 27
call the number below
write to us at any time
we met at noon @ the station
follow @someone for more
price @ 5 each
a + b = c
The cat sat on the mat, then it slept.
nothing to see here at all
Der Zug kam um 8 Uhr an.
Il y a 3 chats et 2 chiens.
In 2023, 45% of 1,200 people agreed (see table 2).
for i in range(10): x[i] = y[i] * 2
"""


def parsed(lines: str = LINES) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Each line without its marks, and the (start, end, kind) of its spans."""
    found = []
    for line in lines.splitlines():
        plain, spans = "", []
        for number, part in enumerate(line.split("{")):
            if not number:
                plain = part
                continue
            marked, after = part.split("}", 1)
            kind, value = marked.split(":", 1)
            spans.append((len(plain), len(plain) + len(value), kind))
            plain += value + after
        found.append((plain, spans))
    return found
